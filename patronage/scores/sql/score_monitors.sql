-- The four monitors with their alerts.
WITH cases AS (
    SELECT *, date_trunc('month', scored_at) = date_trunc('month', min(scored_at) OVER ()) AS in_baseline
    FROM ${scored_cases}
), known AS (SELECT * FROM cases WHERE churned IN (0, 1)), figures AS (
    SELECT 'mean_score' AS monitor, scored_at::DATE AS period_start, avg(score) AS observed,
           (SELECT avg(score) FROM cases WHERE in_baseline) AS expected, 0.03 AS allowed
    FROM cases GROUP BY 2
    UNION ALL
    SELECT 'high_risk_share', date_trunc('week', scored_at)::DATE, avg((score > 0.6)::INT),
           (SELECT avg((score > 0.6)::INT) FROM cases WHERE in_baseline), 0.05
    FROM cases GROUP BY 2
    UNION ALL
    SELECT 'brier', date_trunc('quarter', scored_at)::DATE, avg((score - churned) ** 2),
           (SELECT avg((score - churned) ** 2) FROM known WHERE in_baseline), 0.02
    FROM known GROUP BY 2
    UNION ALL
    SELECT 'churn_rate', date_trunc('month', scored_at)::DATE, avg(churned), avg(score), 0.05 FROM known GROUP BY 2
)
SELECT * EXCLUDE (allowed),
       coalesce(round(if(monitor = 'brier', observed - expected, abs(observed - expected)), 9) > allowed, false)
           AS alert
FROM figures
