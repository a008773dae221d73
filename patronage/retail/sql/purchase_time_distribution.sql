-- Lines per hour and weekday, and the customers who favour each.
WITH lines AS (
    SELECT customer_id, unnest(['hour', 'weekday']) AS dimension,
           unnest([hour(invoice_date), isodow(invoice_date) - 1]) AS slot
    FROM retail_lines
), habits AS (
    SELECT customer_id, dimension, slot, count(*) AS n,
           row_number() OVER (PARTITION BY customer_id, dimension ORDER BY n DESC, slot) AS place
    FROM lines GROUP BY customer_id, dimension, slot
), slots AS (
    SELECT 'hour' AS dimension, range AS slot FROM range(24) UNION ALL SELECT 'weekday', range FROM range(7)
)
SELECT dimension, slot::INT AS slot, coalesce(sum(n), 0)::BIGINT AS line_count,
       coalesce(sum(n), 0) / (SELECT count(*) FROM retail_lines) AS line_share,
       count(customer_id) FILTER (place = 1) AS modal_customers
FROM slots LEFT JOIN habits USING (dimension, slot) GROUP BY dimension, slot
