-- Every item's features.
SELECT item_id, count(*) FILTER (is_view) AS views, count(*) FILTER (is_purchase) AS purchases,
       coalesce(purchases / nullif(views, 0), 0) AS conversion_rate, max(category_id) AS category_id,
       max(depth) AS category_depth, coalesce(bool_or(is_available), false) AS is_available,
       (min(now_ms - event_ms) FILTER (is_view) // 86400000)::INT AS recency_days
FROM ${distinct_events} FULL JOIN ${item_catalog} USING (item_id) LEFT JOIN ${category_paths} USING (category_id)
GROUP BY item_id
