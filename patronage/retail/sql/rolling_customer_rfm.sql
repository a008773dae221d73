-- Each customer's figures over the twelve months up to every month's end.
WITH purchases AS ${clv_clean_lines}, counted AS (
    SELECT *, last_day(date_trunc('month', invoice_date) + to_months(unnest(range(12))::INT)) AS as_of FROM purchases
)
SELECT as_of, customer_id, (as_of - max(invoice_date)::DATE)::INT AS recency_days, count(DISTINCT invoice) AS frequency,
       round(sum(line_total), 2) AS monetary_total, count(DISTINCT stock_code) AS unique_products
FROM counted WHERE as_of <= (SELECT last_day(max(invoice_date)) FROM purchases) GROUP BY as_of, customer_id
