-- Known customers' paid product lines, one per invoice and product, with their period.
SELECT *, quantity * price AS line_total,
       CASE WHEN invoice_date::DATE BETWEEN '2009-12-01' AND '2010-11-30' THEN 'observation'
            WHEN invoice_date::DATE BETWEEN '2010-12-01' AND '2011-12-09' THEN 'prediction'
            ELSE 'outside' END AS period_name
FROM retail_lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0 AND invoice NOT LIKE 'C%'
  AND stock_code NOT IN ('POST', 'D', 'M', 'DOT', 'S', 'C2', 'PADS', 'AMAZONFEE', 'BANK CHARGES')
QUALIFY row_number() OVER (
    PARTITION BY invoice, stock_code, customer_id
    ORDER BY invoice_date, quantity, price, country, description NULLS LAST) = 1
