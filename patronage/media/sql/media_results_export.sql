-- The planning parameters of every channel.
WITH earnings AS (SELECT market_id, channel, avg(amount) AS mean_contribution FROM ${draw_contributions} GROUP BY ALL)
SELECT market_id, channel, alpha, lam, coalesce(mean_contribution / nullif(avg(saturated), 0), 0) AS calibrated_beta,
       max(spend) AS max_spend, avg(spend) AS mean_spend, mean_contribution, avg(revenue) AS mean_revenue
FROM ${media_adstock_saturation} JOIN ${media_design_table} USING (market_id, date_week)
JOIN ${mean_parameters} USING (market_id, channel) JOIN earnings USING (market_id, channel)
WHERE split = 'train' GROUP BY market_id, channel, alpha, lam, mean_contribution
