-- The badge of every current bestseller for every visitor.
WITH catalog AS ${item_catalog}, log AS (FROM ${distinct_events} LEFT JOIN catalog USING (item_id)), best AS (
    SELECT item_id, category_id, price, row_number() OVER (ORDER BY count(*) DESC, item_id)::INT AS offer_rank
    FROM log WHERE is_purchase AND event_ms >= now_ms - 30 * 86400000::BIGINT
    GROUP BY item_id, category_id, price QUALIFY offer_rank <= 20
), visitors AS (
    SELECT visitor_id, count(*) < 5 AS cold_start, unnest(range(1, 21))::INT AS offer_rank FROM log GROUP BY visitor_id
), touched AS (
    SELECT visitor_id, category_id, true AS known, min(price) AS lowest FROM log GROUP BY visitor_id, category_id
), owned AS (SELECT DISTINCT visitor_id, item_id, true AS bought FROM log WHERE is_purchase)
SELECT visitor_id, offer_rank, item_id, cold_start,
       CASE WHEN bought THEN 'Replenishment' WHEN category_id IS NULL THEN 'Other' WHEN known IS NULL THEN 'Discovery'
            WHEN price > lowest THEN 'Upsell' ELSE 'Other' END AS offer_type,
       avg((offer_type = 'Discovery')::INT) OVER (PARTITION BY visitor_id) AS discovery_share
FROM visitors JOIN best USING (offer_rank) LEFT JOIN touched USING (visitor_id, category_id)
LEFT JOIN owned USING (visitor_id, item_id)
