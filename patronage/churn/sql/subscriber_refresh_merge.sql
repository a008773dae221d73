-- Every account's newest state.
WITH states AS (SELECT * FROM subscriber_refreshes UNION ALL BY NAME SELECT * FROM subscribers)
SELECT subscriber_id, refresh_date,
       CASE WHEN refresh_date IS NULL THEN 'kept'
            WHEN subscriber_id IN (SELECT subscriber_id FROM subscribers) THEN 'updated' ELSE 'inserted' END AS origin,
       * EXCLUDE (subscriber_id, refresh_date)
FROM states QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY refresh_date DESC NULLS LAST) = 1
