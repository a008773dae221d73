-- The e-mail funnel of every mailed segment.
SELECT rfm_segment, count(DISTINCT customer_id) AS customers, count(campaign_id) AS sent, sum(opened)::BIGINT AS opens,
       sum(clicked)::BIGINT AS clicks, sum(purchased)::BIGINT AS purchases, opens / sent AS open_rate,
       coalesce(clicks / nullif(opens, 0), 0) AS click_rate,
       coalesce(purchases / nullif(clicks, 0), 0) AS purchase_rate, customers * (1 - open_rate) AS priority_score
FROM ${rfm_segments} LEFT JOIN ${campaign_sends_load} USING (customer_id)
GROUP BY rfm_segment HAVING sent > 0
