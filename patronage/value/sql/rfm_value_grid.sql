-- Future revenue by recency and frequency score.
SELECT rfm_recency_score, rfm_frequency_score, count(customer_id) AS customers, avg(clv_12m) AS mean_clv,
       avg((clv_12m = 0)::INT) AS zero_share
FROM (SELECT (range // 5 + 1)::INT AS rfm_recency_score, (range % 5 + 1)::INT AS rfm_frequency_score FROM range(25))
LEFT JOIN ${clv_rfm_scores} USING (rfm_recency_score, rfm_frequency_score)
LEFT JOIN ${clv_labels} USING (customer_id)
GROUP BY ALL
