-- Nulls and distinct values of every column, and the distribution of the two numeric ones.
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM retail_lines) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *, CASE WHEN column_name IN ('quantity', 'price') THEN try_cast(cell AS DOUBLE) END AS number FROM cells
)
SELECT column_name, count(*) - count(cell) AS null_count, 100 * avg((cell IS NULL)::INT) AS null_pct,
       count(DISTINCT cell) AS distinct_values, avg(number) AS mean_value, stddev_samp(number) AS std_value,
       min(number) AS min_value, quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS q2,
       quantile_cont(number, 0.75) AS q3, max(number) AS max_value
FROM typed GROUP BY column_name
