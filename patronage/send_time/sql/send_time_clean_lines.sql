-- Known domestic customers' product purchases, one line per invoice and product.
SELECT * FROM retail_lines
WHERE customer_id IS NOT NULL AND country = 'United Kingdom' AND quantity >= 0 AND invoice NOT LIKE 'C%'
  AND stock_code NOT LIKE 'TEST%' AND stock_code NOT IN ('POST', 'D', 'M', 'DOT', 'ADJUST', 'ADJUST2', 'BANK CHARGES')
QUALIFY row_number() OVER (
    PARTITION BY invoice, stock_code, customer_id ORDER BY invoice_date, quantity, price, description NULLS LAST) = 1
