-- Every segmented customer with their open rate, 0 if they were never mailed.
SELECT customer_id, rfm_segment, recency_days, frequency, coalesce(avg(opened), 0) AS open_rate
FROM ${rfm_segments} LEFT JOIN ${campaign_sends_load} USING (customer_id) GROUP BY ALL
