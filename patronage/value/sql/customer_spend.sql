-- Each observed customer's recency, invoices, and spend in both years.
SELECT customer_id,
       (DATE '2010-11-30' - (max(invoice_date) FILTER (period_name = 'observation'))::DATE)::INT AS recency_days,
       count(DISTINCT invoice) FILTER (period_name = 'observation') AS frequency,
       round(sum(line_total) FILTER (period_name = 'observation'), 2) AS past,
       round(coalesce(sum(line_total) FILTER (period_name = 'prediction'), 0), 2) AS future
FROM ${clv_clean_lines} GROUP BY customer_id HAVING frequency > 0
