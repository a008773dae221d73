-- The five value segments by last year's spend.
WITH members AS (
    SELECT *, sum(past) OVER () AS all_past,
           CASE WHEN past >= quantile_cont(past, 0.9) OVER () THEN 'Champions'
                WHEN past >= quantile_cont(past, 0.75) OVER () THEN 'High Value'
                WHEN past >= quantile_cont(past, 0.4) OVER () THEN 'Growing'
                WHEN past >= quantile_cont(past, 0.1) OVER () THEN 'Occasional' ELSE 'Dormant' END AS segment
    FROM ${customer_spend}
)
SELECT segment, count(customer_id) AS customers, coalesce(avg(past), 0) AS mean_past,
       coalesce(avg(future), 0) AS mean_future, coalesce(sum(past / all_past), 0) AS value_share,
       coalesce(avg(recency_days), 0) AS mean_recency_days,
       coalesce((list(customer_id ORDER BY past DESC, customer_id) FILTER (past IS NOT NULL))[:20], []) AS top_customers
FROM (SELECT unnest(['Champions', 'High Value', 'Growing', 'Occasional', 'Dormant']) AS segment)
LEFT JOIN members USING (segment) GROUP BY segment
