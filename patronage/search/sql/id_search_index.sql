-- Every part of a customer's or an active visitor's id, with the ids that contain it.
WITH ids AS (
    SELECT 'customer' AS directory, customer_id AS id FROM ${clv_labels}
    UNION ALL
    SELECT 'visitor', visitor_id FROM ${distinct_events} GROUP BY ALL HAVING count_if(is_view) >= 5 OR NOT bool_and(is_view)),
texts AS (
    SELECT DISTINCT directory, substring(id::VARCHAR, start, size) AS search_text
    FROM ids, range(1, 21) AS starts(start), range(21) AS sizes(size))
SELECT directory, search_text, count(*) AS matches, min(id, 50) AS suggestions,
       max(id) FILTER (id::VARCHAR = search_text) AS exact_id
FROM texts JOIN (SELECT *, id::VARCHAR AS text FROM ids) USING (directory)
WHERE contains(text, search_text)
GROUP BY ALL
