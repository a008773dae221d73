-- Gaps between consecutive purchase lines that last 30, 60 and 90 days or more.
WITH gaps AS (
    SELECT customer_id,
           date_sub('day', lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date), invoice_date) AS gap
    FROM ${send_time_clean_lines}
)
SELECT min_days, count(gap) AS gaps, count(*) FILTER (gap >= min_days) AS long_gaps,
       count(DISTINCT customer_id) FILTER (gap >= min_days) AS customers,
       avg((gap >= min_days)::INT) AS reactivation_rate
FROM (SELECT *, unnest([30, 60, 90]) AS min_days FROM gaps) GROUP BY min_days
