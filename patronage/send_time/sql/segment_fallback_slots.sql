-- Their segment's best slot for customers with thin history.
WITH segments AS ${rfm_segments}, best AS (
    SELECT rfm_segment, send_dow::INT AS send_dow, send_hour::INT AS send_hour, count(*) AS slot_sends,
           avg(opened) AS slot_open_rate
    FROM segments JOIN ${campaign_sends_load} USING (customer_id) GROUP BY rfm_segment, send_dow, send_hour
    QUALIFY row_number() OVER (PARTITION BY rfm_segment ORDER BY slot_open_rate DESC, send_dow, send_hour) = 1
)
SELECT customer_id, rfm_segment, send_dow, send_hour, slot_sends, slot_open_rate
FROM segments LEFT JOIN best USING (rfm_segment) WHERE frequency < 5
