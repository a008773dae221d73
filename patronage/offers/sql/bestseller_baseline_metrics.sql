-- The ranking quality of offering everyone the five bestsellers.
WITH log AS ${distinct_events}, best AS (
    SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS place
    FROM log WHERE is_purchase AND day_no BETWEEN 91 AND 120 GROUP BY item_id QUALIFY place <= 5
), truth AS (
    SELECT DISTINCT visitor_id, item_id FROM log
    WHERE is_purchase AND day_no BETWEEN 121 AND 135 AND visitor_id IN (SELECT visitor_id FROM log WHERE day_no <= 120)
), graded AS (
    SELECT count(*) AS bought, count(place) AS hits, coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM truth LEFT JOIN best USING (item_id) GROUP BY visitor_id
)
SELECT count(*) AS visitors, avg(hits / 5) AS precision_at_5, avg(hits / bought) AS recall_at_5,
       avg((hits > 0)::INT) AS hit_rate,
       avg(gain / list_sum([1 / log2(place + 2) FOR place IN range(least(bought, 5))])) AS ndcg_at_5
FROM graded
