-- The twenty best sellers under every filter of category, availability and purchases, and how many items pass it.
WITH banded AS (
    SELECT *, CASE WHEN purchases = 0 THEN '0' WHEN purchases < 5 THEN '1-4' WHEN purchases < 20 THEN '5-19'
                   ELSE '20+' END AS band
    FROM ${item_features})
SELECT category_filter, availability_filter, purchase_filter,
       row_number() OVER (passing ORDER BY purchases DESC, item_id)::INT AS sales_rank,
       count(*) OVER passing AS matching_items, item_id, views, purchases, conversion_rate, category_id, is_available
FROM banded, unnest(['all', coalesce(category_id::VARCHAR, 'unknown')]) AS categories(category_filter),
     unnest(['all', if(is_available, 'available', 'unavailable')]) AS availabilities(availability_filter),
     unnest(['all', band]) AS bands(purchase_filter)
WINDOW passing AS (PARTITION BY category_filter, availability_filter, purchase_filter)
QUALIFY sales_rank <= 20
