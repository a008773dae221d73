-- Revenue and saturation warnings for every spend plan.
WITH asked AS (
    SELECT request_id, market_id, unnest(['tv', 'ooh', 'print', 'facebook', 'search']) AS channel,
           unnest([spend.tv, spend.ooh, spend.print, spend.facebook, spend.search]) AS planned
    FROM scoring_requests WHERE request_kind = 'spend'
), channels AS (
    SELECT *, lam * max_spend * (1 - least(alpha, 0.99)) AS half,
           if(max_spend = 0, 0, planned / (planned + half)) AS level,
           if(max_spend = 0, 0, mean_contribution * level / (mean_spend / (mean_spend + half))) AS amount
    FROM asked LEFT JOIN ${media_results_export} USING (market_id, channel)
), statuses AS (
    SELECT request_id, CASE WHEN count(*) FILTER (planned >= 0) < 5 THEN 'invalid' WHEN count(lam) < 5 THEN 'not_found'
                            ELSE 'ok' END AS status
    FROM channels GROUP BY request_id
), answers AS (
    SELECT request_id, 'ok' AS status, max(amount) FILTER (channel = 'tv') AS tv,
           max(amount) FILTER (channel = 'ooh') AS ooh, max(amount) FILTER (channel = 'print') AS print,
           max(amount) FILTER (channel = 'facebook') AS facebook, max(amount) FILTER (channel = 'search') AS search,
           sum(amount - mean_contribution) AS revenue_delta, max(mean_revenue) + revenue_delta AS predicted_revenue,
           coalesce(list(channel ORDER BY channel) FILTER (level > 0.8), []) AS high_channels,
           coalesce(list(channel ORDER BY channel) FILTER (level > 0.6 AND level <= 0.8), []) AS moderate_channels
    FROM channels GROUP BY request_id
)
SELECT * FROM statuses LEFT JOIN answers USING (request_id, status)
