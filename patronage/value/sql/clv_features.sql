-- The behaviour features of every observed customer.
WITH lines AS (SELECT * FROM ${clv_clean_lines} WHERE period_name = 'observation'), invoices AS (
    SELECT customer_id, sum(line_total) AS total, min(invoice_date) AS placed,
           date_sub('day', lag(placed) OVER (PARTITION BY customer_id ORDER BY placed), placed) AS gap
    FROM lines GROUP BY customer_id, invoice
), orders AS (
    SELECT customer_id, avg(total) AS mean_total, max(total) AS max_total, coalesce(avg(gap), 0) AS gap_mean,
           coalesce(stddev_samp(gap), 0) AS gap_std
    FROM invoices GROUP BY customer_id
)
SELECT customer_id, (DATE '2010-11-30' - max(invoice_date)::DATE)::INT AS recency_days,
       count(DISTINCT invoice) AS frequency, sum(line_total) AS monetary_total, max(mean_total) AS monetary_avg,
       max(max_total) AS monetary_max, (max(invoice_date)::DATE - min(invoice_date)::DATE)::INT AS tenure_days,
       if(tenure_days = 0, frequency, frequency * 30.44 / tenure_days)::DOUBLE AS purchase_velocity,
       max(gap_mean) AS inter_purchase_days_avg, max(gap_std) AS inter_purchase_days_std,
       count(DISTINCT stock_code) AS unique_products, 0::DOUBLE AS cancellation_rate,
       avg(quantity) AS avg_quantity_per_item, bool_or(country = 'United Kingdom')::INT AS uk_customer,
       month(min(invoice_date))::INT AS acquisition_month, quarter(min(invoice_date))::INT AS acquisition_quarter,
       bool_or(month(invoice_date) >= 10)::INT AS purchased_in_q4,
       avg((isodow(invoice_date) >= 6)::INT) AS weekend_purchase_ratio,
       avg((hour(invoice_date) >= 17)::INT) AS evening_purchase_ratio
FROM lines JOIN orders USING (customer_id) GROUP BY customer_id
