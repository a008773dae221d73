-- Fifty points of every channel's response curve.
WITH channels AS (
    SELECT *, if(max_spend = 0, 0, calibrated_beta * lam * max_spend / (mean_spend + lam * max_spend) ** 2)
                  AS current_slope,
           max_spend > 0
           AND row_number() OVER (PARTITION BY market_id, max_spend > 0 ORDER BY current_slope, channel) = 1
               AS most_saturated
    FROM ${media_results_export}
)
SELECT market_id, channel, point_no, 2 * max_spend * point_no / 49 AS spend,
       if(max_spend = 0, 0, calibrated_beta * spend / (spend + lam * max_spend)) AS contribution, current_slope,
       most_saturated
FROM (SELECT *, unnest(range(50))::INT AS point_no FROM channels)
