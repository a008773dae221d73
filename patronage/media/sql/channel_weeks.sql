-- Every week and channel with its spend and the scaled spends of the last eight rows, newest first.
WITH spends AS (
    SELECT market_id, date_week, split, revenue, unnest(['tv', 'ooh', 'print', 'facebook', 'search']) AS channel,
           unnest([tv_spend, ooh_spend, print_spend, facebook_spend, search_spend]) AS spend
    FROM ${media_design_table}
), scaled AS (
    SELECT *, coalesce(spend / nullif(max(spend) FILTER (split = 'train') OVER (PARTITION BY market_id, channel), 0), 0)
                  AS x
    FROM spends
)
SELECT *, list_reverse(list(x) OVER (PARTITION BY market_id, channel ORDER BY date_week ROWS 7 PRECEDING)) AS recent
FROM scaled
