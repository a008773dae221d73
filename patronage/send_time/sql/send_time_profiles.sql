-- Every domestic customer's purchase habits.
WITH timed AS (
    SELECT *, invoice_date::DATE AS day, hour(invoice_date)::INT AS hour, isodow(invoice_date)::INT - 1 AS dow
    FROM ${send_time_clean_lines}
), lines AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, hour) AS same_hour,
           count(*) OVER (PARTITION BY customer_id, dow) AS same_dow, count(*) OVER (PARTITION BY customer_id) AS own
    FROM timed
)
SELECT customer_id, first(hour ORDER BY same_hour DESC, hour) AS modal_purchase_hour,
       first(dow ORDER BY same_dow DESC, dow) AS modal_purchase_dow,
       avg(ln(own / same_hour)) / ln(24) AS purchase_hour_entropy,
       count(*) / greatest(max(day) - min(day), 1) AS avg_daily_txn_count,
       (max(max(day)) OVER () - max(day))::INT AS recency_days, count(DISTINCT day) AS frequency,
       round(sum(quantity * price), 2) AS monetary_total, (max(day) - min(day))::INT AS tenure_days, 1 AS country_uk,
       count(DISTINCT stock_code) AS unique_products, 0::DOUBLE AS cancellation_rate
FROM lines GROUP BY customer_id
