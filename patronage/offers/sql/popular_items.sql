-- The twenty most purchased items with their demand and attributes.
WITH demand AS (
    SELECT item_id, count(*) FILTER (is_view) AS views, count(*) FILTER (is_cart) AS carts,
           count(*) FILTER (is_purchase) AS purchases, coalesce(purchases / nullif(views, 0), 0) AS conversion_rate
    FROM ${distinct_events} GROUP BY item_id HAVING purchases > 0
)
SELECT (row_number() OVER (ORDER BY purchases DESC, item_id))::INT AS sales_rank, demand.*, category_id,
       coalesce(is_available, false) AS is_available, price
FROM demand LEFT JOIN ${item_catalog} USING (item_id) QUALIFY sales_rank <= 20
