-- Sends with their features and their split by time.
WITH events AS (
    SELECT campaign_id, grid.customer_id, send_datetime, grid.* EXCLUDE (customer_id), opened::INT AS opened,
           CASE WHEN send_datetime < min(send_datetime) OVER () + INTERVAL 18 MONTH THEN 'train'
                WHEN send_datetime >= min(send_datetime) OVER () + INTERVAL 24 MONTH THEN 'unused' END AS part
    FROM ${campaign_sends_load} JOIN ${send_time_slot_grid} AS grid USING (customer_id, send_hour, send_dow)
)
SELECT * EXCLUDE (part),
       coalesce(part, CASE WHEN 2 * epoch_us(send_datetime)
                                <= epoch_us(min(send_datetime) OVER parts) + epoch_us(max(send_datetime) OVER parts)
                           THEN 'validation' ELSE 'test' END) AS split
FROM events WINDOW parts AS (PARTITION BY part)
