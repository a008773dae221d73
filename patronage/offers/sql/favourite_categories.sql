-- The known category that each visitor viewed most.
SELECT visitor_id, category_id AS favorite_category
FROM ${distinct_events} JOIN ${item_catalog} USING (item_id) WHERE is_view AND category_id IS NOT NULL
GROUP BY visitor_id, category_id
QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY count(*) DESC, category_id) = 1
