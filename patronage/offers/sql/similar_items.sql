-- Every item's five most similar items, by brute force.
WITH picks AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS audience
    FROM (SELECT DISTINCT visitor_id, item_id FROM visitor_events WHERE event_type <> 'view')
), pairs AS (
    SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS shared_visitors,
           count(*) / sqrt(max(a.audience * b.audience)) AS similarity
    FROM picks AS a JOIN picks AS b USING (visitor_id) WHERE a.item_id <> b.item_id GROUP BY a.item_id, b.item_id
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id)::INT
           AS similar_rank,
       similar_item_id, shared_visitors, similarity
FROM pairs QUALIFY similar_rank <= 5
