-- Errors of last year's spend as a forecast of next year's.
WITH ranked AS (
    SELECT *, rank() OVER (ORDER BY past) + (count(*) OVER (PARTITION BY past) - 1) / 2 AS past_rank,
           rank() OVER (ORDER BY future) + (count(*) OVER (PARTITION BY future) - 1) / 2 AS future_rank
    FROM ${customer_spend}
)
SELECT count(*) AS customers, avg(abs(future - past)) AS mae, sqrt(avg((future - past) ** 2)) AS rmse,
       coalesce(100 * avg(abs(future - past) / future) FILTER (future > 0), 0) AS mape,
       nullif(corr(past_rank, future_rank), 'nan'::DOUBLE) AS spearman
FROM ranked
