-- The plans in which the other channels absorb one channel's change.
WITH present AS (
    SELECT market_id, channel, avg(spend) AS spend FROM ${channel_weeks} WHERE split = 'train' GROUP BY ALL
), asked AS (
    SELECT request_id, market_id, unnest(['tv', 'ooh', 'print', 'facebook', 'search']) AS changed_channel,
           unnest([spend.tv, spend.ooh, spend.print, spend.facebook, spend.search]) AS wanted
    FROM scoring_requests WHERE request_kind = 'spend'
), plans AS (
    SELECT *, wanted - max(spend) FILTER (channel = changed_channel) OVER plan AS delta,
           sum(spend) FILTER (channel <> changed_channel) OVER plan AS others,
           CASE WHEN channel = changed_channel THEN wanted WHEN others = 0 THEN 0
                ELSE round(greatest(0, spend - delta * spend / others)) END AS amount
    FROM asked JOIN present USING (market_id) WHERE wanted >= 0
    WINDOW plan AS (PARTITION BY request_id, changed_channel)
)
SELECT request_id, changed_channel, max(amount) FILTER (channel = 'tv') AS tv,
       max(amount) FILTER (channel = 'ooh') AS ooh, max(amount) FILTER (channel = 'print') AS print,
       max(amount) FILTER (channel = 'facebook') AS facebook, max(amount) FILTER (channel = 'search') AS search
FROM plans GROUP BY request_id, changed_channel
