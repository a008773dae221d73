-- Lines and revenue touched by each data issue.
WITH lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country) AS copy
    FROM retail_lines
), flagged AS (
    SELECT quantity * price AS amount,
           unnest(['null_customer', 'cancellation', 'non_product', 'bad_price', 'bad_quantity',
                   'cancelled_bad_quantity', 'duplicate']) AS issue,
           unnest([customer_id IS NULL, invoice LIKE 'C%',
                   regexp_matches(stock_code, '^[A-Za-z]') AND NOT regexp_matches(stock_code, '^C[0-9]'),
                   price <= 0, quantity <= 0, invoice LIKE 'C%' AND quantity <= 0, copy > 1]) AS hit
    FROM lines
)
SELECT issue, count(*) FILTER (hit) AS line_count, 100 * avg(hit::INT) AS line_pct,
       round(coalesce(sum(amount) FILTER (hit), 0), 2) AS revenue
FROM flagged GROUP BY issue
