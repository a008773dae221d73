-- Equal-count quintile scores of recency, frequency and spend.
WITH customers AS (SELECT *, greatest(count(*) OVER () - 1, 1) AS steps FROM ${customer_spend})
SELECT customer_id,
       6 - greatest(1, ceil(5 * (row_number() OVER (ORDER BY recency_days, customer_id) - 1) / steps))::INT
           AS rfm_recency_score,
       greatest(1, ceil(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / steps))::INT
           AS rfm_frequency_score,
       greatest(1, ceil(5 * (row_number() OVER (ORDER BY past, customer_id) - 1) / steps))::INT AS rfm_monetary_score,
       rfm_recency_score + rfm_frequency_score + rfm_monetary_score AS rfm_combined_score
FROM customers
