-- Customers and revenue by whether they bought in the observation year, the prediction year or both.
WITH customers AS (
    SELECT sum(line_total) FILTER (period_name = 'observation') AS past,
           sum(line_total) FILTER (period_name = 'prediction') AS future,
           CASE WHEN future IS NULL THEN 'lapsed' WHEN past IS NULL THEN 'new' ELSE 'retained' END AS member_of
    FROM ${clv_clean_lines} WHERE period_name <> 'outside' GROUP BY customer_id
)
SELECT customer_group, count(member_of) AS customers, round(coalesce(fsum(past), 0), 2) AS past_revenue,
       round(coalesce(fsum(future), 0), 2) AS future_revenue,
       coalesce(sum(future) / (SELECT sum(future) FROM customers), 0) AS future_share
FROM (SELECT unnest(['retained', 'lapsed', 'new']) AS customer_group) LEFT JOIN customers ON customer_group = member_of
GROUP BY customer_group
