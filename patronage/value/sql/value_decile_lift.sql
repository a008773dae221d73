-- Future revenue in deciles of past and of future spend.
WITH rankings AS (
    SELECT *, unnest(['past', 'future']) AS ranked_by, unnest([past, future]) AS value FROM ${customer_spend}
), members AS (
    SELECT *, greatest(1, ceil(10 * (row_number() OVER (PARTITION BY ranked_by ORDER BY value, customer_id) - 1)
                               / greatest(count(*) OVER (PARTITION BY ranked_by) - 1, 1)))::INT AS decile
    FROM rankings
)
SELECT ranked_by, decile, count(*) AS customers, avg(past) AS mean_past, avg(future) AS mean_future,
       median(future) AS median_future, sum(future) AS total_future,
       coalesce(10 * sum(future) / nullif(sum(sum(future)) OVER (PARTITION BY ranked_by), 0), 0) AS lift,
       stddev_samp(future - past) AS error_std
FROM members GROUP BY ranked_by, decile
