-- Every month's PSI against the first.
WITH shares AS (
    SELECT date_trunc('month', scored_at)::DATE AS month_start, count(*) AS cases, avg(inside) AS c,
           max(baseline_share) AS b
    FROM ${baseline_bins} GROUP BY month_start, bin
)
SELECT month_start, cases, sum((c - b) * ln((c + 1e-8) / (b + 1e-8))) AS psi,
       CASE WHEN psi > 0.2 THEN 'retrain' WHEN psi > 0.1 THEN 'warning' ELSE 'ok' END AS status
FROM shares GROUP BY month_start, cases
