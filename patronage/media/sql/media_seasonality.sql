-- Mean revenue and spend by ISO week and by quarter.
SELECT market_id, grain, period_no, count(*) AS weeks, avg(revenue) AS mean_revenue, avg(tv_spend) AS tv,
       avg(ooh_spend) AS ooh, avg(print_spend) AS print, avg(facebook_spend) AS facebook, avg(search_spend) AS search
FROM (SELECT *, unnest(['week', 'quarter']) AS grain, unnest([week(date_week), quarter(date_week)])::INT AS period_no
      FROM media_weeks)
GROUP BY ALL
