-- The distribution of future revenue among cold-start, repeat and all customers.
SELECT customer_group, count(*) AS customers, avg((future = 0)::INT) AS zero_share, avg(future) AS mean_future,
       max(future) AS max_future, avg(future) FILTER (future > 0) AS mean_positive, median(future) AS median_future,
       quantile_cont(future, 0.99) AS p99_future
FROM (SELECT future, unnest(['all', if(frequency < 2, 'cold_start', 'repeat')]) AS customer_group
      FROM ${customer_spend})
GROUP BY customer_group
