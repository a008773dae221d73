-- Volume, revenue and customers per month, per year and overall.
WITH lines AS (
    SELECT *, invoice_date = min(invoice_date) OVER (PARTITION BY customer_id) AS is_first FROM retail_lines
), periods AS (
    SELECT *, unnest([strftime(invoice_date, '%Y-%m'), strftime(invoice_date, '%Y'), 'all']) AS period_name FROM lines
), hourly AS (
    SELECT *, count(*) OVER (PARTITION BY period_name, hour(invoice_date)) AS lines_in_hour FROM periods
)
SELECT period_name, count(*) AS line_count, count(*) FILTER (invoice LIKE 'C%') AS cancelled_lines,
       avg((invoice LIKE 'C%')::INT) AS cancel_rate,
       round(coalesce(sum(quantity * price) FILTER (invoice NOT LIKE 'C%' AND quantity > 0 AND price > 0), 0), 2)
           AS revenue,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) FILTER (is_first) AS new_customers,
       count(DISTINCT country) AS countries, min(invoice_date)::DATE AS first_date,
       max(invoice_date)::DATE AS last_date,
       first(hour(invoice_date) ORDER BY lines_in_hour DESC, hour(invoice_date))::INT AS peak_hour
FROM hourly GROUP BY period_name
