-- Customers in fifty equal bins of recency, frequency and spend, clipped at the 99th percentile.
WITH measured AS (
    FROM (SELECT recency_days::DOUBLE AS recency_days, frequency::DOUBLE AS frequency, past AS monetary_total
          FROM ${customer_spend})
    UNPIVOT (value FOR measure IN (recency_days, frequency, monetary_total))
), limits AS (
    SELECT measure, min(value) AS low, quantile_cont(value, 0.99) AS high FROM measured GROUP BY measure
), binned AS (
    SELECT *, least(floor(coalesce((least(value, high) - low) / nullif(high - low, 0), 0) * 50) + 1, 50)::INT AS bin_no
    FROM measured JOIN limits USING (measure)
)
SELECT measure, bin_no, low + (high - low) * (bin_no - 1) / 50 AS bin_low,
       low + (high - low) * bin_no / 50 AS bin_high, count(*) AS customers
FROM binned GROUP BY measure, bin_no, low, high
