-- The AUC of every slice with at least twenty cases, from the rank-sum formula.
WITH sliced AS (
    SELECT score, churned, unnest(['contract', 'internet_service', 'senior_citizen']) AS dimension,
           unnest([coalesce(contract, 'Unknown'), internet_service, senior_citizen::VARCHAR]) AS slice
    FROM ${decided_cases}
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY dimension, slice ORDER BY score)
              + (count(*) OVER (PARTITION BY dimension, slice, score) - 1) / 2 AS mean_rank
    FROM sliced
)
SELECT dimension, slice, count(*) AS cases, avg(churned) AS churn_rate, avg(score) AS mean_score,
       (sum(mean_rank * churned) - sum(churned) * (sum(churned) + 1) / 2) / nullif(sum(churned) * sum(1 - churned), 0)
           AS auc
FROM ranked GROUP BY dimension, slice HAVING cases >= 20
