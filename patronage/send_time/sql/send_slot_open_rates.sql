-- The observed open rate of every weekly slot, beside the rate typical of its hour.
WITH slots AS (SELECT DISTINCT send_dow, send_hour, industry_open_rate_by_hour FROM ${send_time_slot_grid})
SELECT send_dow::INT AS send_dow, send_hour::INT AS send_hour, count(campaign_id) AS sent,
       coalesce(sum(opened), 0)::BIGINT AS opens, avg(opened) AS open_rate,
       max(industry_open_rate_by_hour) AS industry_open_rate
FROM slots LEFT JOIN ${campaign_sends_load} USING (send_dow, send_hour)
GROUP BY send_dow, send_hour
