-- Recency and frequency quartiles, and the segment they imply.
WITH scores AS (
    SELECT customer_id, recency_days, frequency,
           4 - (quantile_cont(recency_days, 0.25) OVER () < recency_days)::INT
             - (quantile_cont(recency_days, 0.5) OVER () < recency_days)::INT
             - (quantile_cont(recency_days, 0.75) OVER () < recency_days)::INT AS r_score,
           greatest(1, ceil(4 * (row_number() OVER (ORDER BY frequency, customer_id) - 1)
                            / greatest(count(*) OVER () - 1, 1)))::INT AS f_score
    FROM ${send_time_profiles}
)
SELECT *, CASE WHEN r_score = 4 AND f_score >= 3 THEN 'Champions'
               WHEN r_score >= 2 AND f_score >= 3 THEN 'Loyal'
               WHEN r_score <= 2 AND f_score >= 2 THEN 'At Risk'
               WHEN r_score = 1 AND f_score <= 2 THEN 'Hibernating'
               ELSE 'Other' END AS rfm_segment
FROM scores
