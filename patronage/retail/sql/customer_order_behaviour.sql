-- Cancellations and baskets per customer in the observation year, from uncleaned lines.
SELECT customer_id, count(DISTINCT invoice) AS invoices,
       count(DISTINCT invoice) FILTER (invoice LIKE 'C%') AS cancelled_invoices,
       cancelled_invoices / invoices AS cancellation_rate, coalesce(sum(quantity) FILTER (sale), 0)::BIGINT AS units,
       avg(quantity * price) FILTER (sale) AS mean_line_revenue,
       count(DISTINCT stock_code) FILTER (sale) AS unique_products,
       count(DISTINCT left(stock_code, 2)) FILTER (sale) AS product_categories
FROM (SELECT *, invoice NOT LIKE 'C%' AND quantity > 0 AND price > 0 AS sale FROM retail_lines)
WHERE customer_id IS NOT NULL AND invoice_date::DATE BETWEEN '2009-12-01' AND '2010-11-30'
GROUP BY customer_id
