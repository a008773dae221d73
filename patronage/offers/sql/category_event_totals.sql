-- Events per category, alone and with its whole branch.
WITH branches AS (SELECT category_id, unnest(lineage) AS head FROM ${category_walks}),
log AS (FROM ${distinct_events} JOIN ${item_catalog} USING (item_id))
SELECT head AS category_id, count(*) FILTER (is_view AND log.category_id = head) AS views,
       count(*) FILTER (is_cart AND log.category_id = head) AS carts,
       count(*) FILTER (is_purchase AND log.category_id = head) AS purchases, count(*) FILTER (is_view) AS branch_views,
       count(*) FILTER (is_cart) AS branch_carts, count(*) FILTER (is_purchase) AS branch_purchases,
       coalesce(branch_purchases / nullif(branch_views, 0), 0) AS branch_conversion
FROM branches LEFT JOIN log USING (category_id) GROUP BY head
