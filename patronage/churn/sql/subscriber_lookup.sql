-- The account, or suggestions, for every typed subscriber id.
WITH accounts AS (
    SELECT *, translate(trim(subscriber_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal
    FROM ${valid_subscribers}
), asked AS (
    SELECT request_id,
           translate(trim(typed_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS typed,
           coalesce(regexp_full_match(typed, '[0-9]{4}-[A-Z0-9]{5}'), false) AS well_formed
    FROM scoring_requests WHERE request_kind = 'subscriber'
), suggested AS (
    SELECT typed, min(subscriber_id, 50) AS ids
    FROM (SELECT DISTINCT typed FROM asked WHERE NOT well_formed) JOIN accounts ON contains(normal, typed)
    GROUP BY typed
)
SELECT request_id,
       CASE WHEN NOT well_formed THEN 'invalid' WHEN subscriber_id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       subscriber_id, tenure, monthly_charges, coalesce(ids, []) AS suggestions
FROM asked LEFT JOIN suggested USING (typed) LEFT JOIN accounts ON normal = if(well_formed, typed, NULL)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY subscriber_id) = 1
