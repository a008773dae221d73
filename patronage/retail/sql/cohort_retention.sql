-- The share of each cohort that buys in each later month.
WITH lines AS (
    SELECT customer_id, date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, invoice_date::DATE)::INT AS month_index
    FROM ${send_time_clean_lines}
), cells AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest((SELECT list(DISTINCT month_index) FROM lines)) AS month_index
    FROM lines GROUP BY cohort_month
)
SELECT cohort_month, month_index, cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention
FROM cells LEFT JOIN lines USING (cohort_month, month_index) GROUP BY cohort_month, month_index, cohort_size
