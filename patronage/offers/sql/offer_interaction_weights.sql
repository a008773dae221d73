-- Active visitors' weighted interactions of the last ninety days.
SELECT visitor_id, item_id, count(*) FILTER (is_view) AS views, count(*) FILTER (is_cart) AS carts,
       count(*) FILTER (is_purchase) AS purchases, views + 2 * carts + 3 * purchases AS weight,
       epoch_ms(max(event_ms)) AS last_seen
FROM ${distinct_events} WHERE event_ms >= now_ms - 90 * 86400000::BIGINT GROUP BY visitor_id, item_id
QUALIFY sum(views) OVER (PARTITION BY visitor_id) >= 5 OR sum(carts + purchases) OVER (PARTITION BY visitor_id) > 0
