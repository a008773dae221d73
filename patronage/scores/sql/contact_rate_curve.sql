-- Churners reached and net value at every contact rate.
WITH ranked AS (
    SELECT churned, row_number() OVER (ORDER BY score DESC, case_id) AS place, count(*) OVER () AS n
    FROM ${decided_cases}
), curve AS (
    SELECT rate_pct, max(n) * rate_pct // 100 AS contacted,
           count(*) FILTER (churned = 1 AND place <= n * rate_pct // 100) AS churners_reached,
           churners_reached / nullif(sum(churned), 0) AS gain, 80 * churners_reached - 20 * contacted AS net_value
    FROM (SELECT *, unnest(range(1, 101))::INT AS rate_pct FROM ranked) GROUP BY rate_pct
)
SELECT *, coalesce(rate_pct = min(rate_pct) FILTER (net_value >= 0) OVER (), false) AS is_break_even,
       row_number() OVER (ORDER BY net_value DESC, rate_pct) = 1 AS is_optimum
FROM curve
