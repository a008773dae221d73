-- Every visitor's features.
WITH depths AS (SELECT visitor_id, avg(viewed_items) AS depth FROM ${visitor_sessions} GROUP BY visitor_id)
SELECT visitor_id, count(*) FILTER (is_view) AS views, count(*) FILTER (is_cart) AS carts,
       count(*) FILTER (is_purchase) AS purchases, coalesce(purchases / nullif(views, 0), 0) AS purchase_rate,
       (max(day_no) - min(day_no) + 1)::INT AS days_active, min(now_ms - event_ms) / 3600000 AS recency_hours,
       max(favorite_category) AS favorite_category, max(depth) AS avg_session_items,
       CASE WHEN purchases >= 5 THEN 'Power Buyer' WHEN purchases > 0 THEN 'Occasional Buyer'
            WHEN carts > 0 THEN 'Cart Abandoner' ELSE 'Browser' END AS behaviour_tag
FROM ${distinct_events} JOIN depths USING (visitor_id) LEFT JOIN ${favourite_categories} USING (visitor_id)
GROUP BY visitor_id
