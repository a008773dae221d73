-- Pearson's correlation of every two measures among repeat customers.
WITH customers AS (
    SELECT * EXCLUDE (n_obs_purchases, is_cold_start)
    FROM ${clv_features} JOIN ${clv_rfm_scores} USING (customer_id) JOIN ${clv_labels} USING (customer_id)
    WHERE is_cold_start = 0
), cells AS (
    FROM customers UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (customer_id))))
)
SELECT a.measure AS measure_a, b.measure AS measure_b, nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b USING (customer_id) WHERE a.measure < b.measure GROUP BY ALL
