-- Each training week's revenue by channel.
WITH weeks AS (
    SELECT market_id, date_week, revenue, coalesce(avg(amount) FILTER (channel = 'tv'), 0) AS tv,
           coalesce(avg(amount) FILTER (channel = 'ooh'), 0) AS ooh,
           coalesce(avg(amount) FILTER (channel = 'print'), 0) AS print,
           coalesce(avg(amount) FILTER (channel = 'facebook'), 0) AS facebook,
           coalesce(avg(amount) FILTER (channel = 'search'), 0) AS search
    FROM ${draw_contributions} GROUP BY ALL
)
SELECT market_id, date_week, revenue, revenue - tv - ooh - print - facebook - search AS base_revenue,
       tv, ooh, print, facebook, search
FROM weeks
