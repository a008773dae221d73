-- The decomposition totalled per year and overall.
WITH totals AS (
    SELECT market_id, period_name, count(*) AS weeks, sum(revenue) AS total_revenue, avg(revenue) AS mean_revenue,
           sum(tv) AS tv, sum(ooh) AS ooh, sum(print) AS print, sum(facebook) AS facebook, sum(search) AS search
    FROM (SELECT *, unnest([year(date_week)::VARCHAR, 'all']) AS period_name FROM ${media_weekly_decomposition})
    GROUP BY market_id, period_name
)
SELECT *, coalesce((tv + ooh + print + facebook + search) / nullif(total_revenue, 0), 0) AS media_share,
       CASE greatest(tv, ooh, print, facebook, search) WHEN tv THEN 'tv' WHEN ooh THEN 'ooh' WHEN print THEN 'print'
            WHEN facebook THEN 'facebook' ELSE 'search' END AS top_channel
FROM totals
