-- Status and profile card for every typed customer id.
WITH asked AS (
    SELECT request_id, CASE WHEN regexp_full_match(trim(typed_id, ' '), '[0-9]{1,18}')
                            THEN nullif(try_cast(typed_id AS BIGINT), 0) END AS customer_id
    FROM scoring_requests WHERE request_kind = 'customer'
)
SELECT request_id,
       CASE WHEN customer_id IS NULL THEN 'invalid' WHEN card.frequency IS NULL THEN 'not_found'
            WHEN card.frequency < 5 THEN 'insufficient_history' ELSE 'ok' END AS status,
       customer_id, if(status = 'ok', card.rfm_segment, NULL) AS rfm_segment,
       if(status = 'ok', card.recency_days, NULL) AS recency_days, if(status = 'ok', card.frequency, NULL) AS frequency,
       if(status = 'ok', card.open_rate, NULL) AS open_rate
FROM asked LEFT JOIN ${customer_cards} AS card USING (customer_id)
