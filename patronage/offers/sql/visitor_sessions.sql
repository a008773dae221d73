-- Sessions end at a pause of more than thirty minutes.
WITH marked AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY visitor_id ORDER BY event_ms) > 1800000 AS opens
    FROM ${distinct_events}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY visitor_id ORDER BY event_ms) AS session_no FROM marked
)
SELECT visitor_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) FILTER (is_view) AS views,
       count(*) FILTER (is_cart) AS carts, count(*) FILTER (is_purchase) AS purchases,
       count(DISTINCT item_id) FILTER (is_view) AS viewed_items
FROM numbered GROUP BY visitor_id, session_no
