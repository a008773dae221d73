-- The distribution of future revenue by the capped number of past invoices.
SELECT order_group, count(*) AS customers, avg((future = 0)::INT) AS zero_share, avg(future) AS mean_future,
       max(future) AS max_future, avg(future) FILTER (future > 0) AS mean_positive,
       quantile_cont(ln(1 + future), 0.25) AS log_q1, quantile_cont(ln(1 + future), 0.5) AS log_median,
       quantile_cont(ln(1 + future), 0.75) AS log_q3
FROM (SELECT *, least(frequency, floor(quantile_cont(frequency, 0.95) OVER ()))::BIGINT AS order_group
      FROM ${customer_spend})
GROUP BY order_group
