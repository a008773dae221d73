-- Each customer's best slot in both halves of the log.
WITH halves AS (
    SELECT *, epoch_us(send_datetime) <= median(epoch_us(send_datetime)) OVER () AS early FROM ${campaign_sends_load}
), best AS (
    SELECT customer_id, early, send_dow::INT AS dow, send_hour::INT AS hour
    FROM halves GROUP BY customer_id, early, send_dow, send_hour
    QUALIFY row_number() OVER (PARTITION BY customer_id, early ORDER BY avg(opened) DESC, send_dow, send_hour) = 1
)
SELECT customer_id, a.dow AS early_dow, a.hour AS early_hour, b.dow AS late_dow, b.hour AS late_hour,
       a.dow = b.dow AND a.hour = b.hour AS same_slot, avg(same_slot::INT) OVER () AS stability_rate
FROM best AS a JOIN best AS b USING (customer_id) WHERE a.early AND NOT b.early
