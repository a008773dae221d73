-- Size, engagement and monthly business case of every segment.
SELECT rfm_segment, count(*) AS customers, avg(open_rate) AS mean_open_rate, avg(recency_days) AS mean_recency_days,
       customers::DOUBLE * 4 * 0.232 * 0.35 * 0.12 * 35 AS baseline_revenue,
       customers::DOUBLE * 4 * 0.38 * 0.35 * 0.12 * 35 AS personal_revenue
FROM ${customer_cards} GROUP BY rfm_segment
