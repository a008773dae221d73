-- Violations per rule of the send log.
WITH counts AS (
    SELECT count(*) - count(customer_id) AS customer_present,
           count(*) FILTER (opened IS NULL OR clicked IS NULL OR purchased IS NULL) AS flags_present,
           count(*) FILTER (opened NOT IN (0, 1) OR clicked NOT IN (0, 1) OR purchased NOT IN (0, 1)) AS flags_binary,
           count(*) FILTER (clicked = 1 AND opened = 0) AS click_needs_open,
           count(*) FILTER (purchased = 1 AND clicked = 0) AS purchase_needs_click,
           count(*) - count(DISTINCT campaign_id) AS unique_campaign,
           count(*) FILTER (channel <> 'email') AS email_channel,
           count(*) FILTER (send_hour NOT BETWEEN 0 AND 23) AS hour_range,
           count(*) FILTER (send_dow NOT BETWEEN 0 AND 6) AS day_range
    FROM campaign_sends
)
SELECT rule_name, bad_rows, bad_rows = 0 AS passed FROM counts UNPIVOT (bad_rows FOR rule_name IN (COLUMNS(*)))
UNION ALL
SELECT 'open_rate', NULL, coalesce(avg(opened) BETWEEN 0.22 AND 0.28, false) FROM campaign_sends WHERE opened IN (0, 1)
