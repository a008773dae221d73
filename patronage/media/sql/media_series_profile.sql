-- Gaps, zeros and the distribution of every weekly series of a market.
SELECT market_id, series, count(*) AS weeks, count(*) - count(value) AS null_weeks,
       count(*) FILTER (value = 0) AS zero_weeks, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS q2,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM media_weeks UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS(* EXCLUDE (market_id, date_week, event_flag))))
GROUP BY market_id, series
