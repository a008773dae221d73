-- Next year's revenue of every observed customer.
SELECT customer_id, frequency AS n_obs_purchases, future AS clv_12m, (frequency < 2)::INT AS is_cold_start
FROM ${customer_spend}
