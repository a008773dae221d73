-- The features of every visitor with every item they touched.
WITH pairs AS (
    SELECT visitor_id, item_id, count(*) FILTER (is_view) AS views, count(*) FILTER (is_cart) AS carts,
           count(*) FILTER (is_purchase) AS purchases,
           carts > 0 AND NOT coalesce(max(event_ms) FILTER (is_purchase) >= max(event_ms) FILTER (is_cart), false)
               AS in_cart
    FROM ${distinct_events} GROUP BY visitor_id, item_id
)
SELECT visitor_id, item_id, views, carts, in_cart,
       if(category_id IS NULL, NULL, coalesce(sum(views) OVER taste / nullif(sum(purchases) OVER taste, 0), 0))
           AS category_affinity,
       coalesce(category_id = favorite_category, false) AS category_match
FROM pairs LEFT JOIN ${item_catalog} USING (item_id) LEFT JOIN ${favourite_categories} USING (visitor_id)
WINDOW taste AS (PARTITION BY visitor_id, category_id)
