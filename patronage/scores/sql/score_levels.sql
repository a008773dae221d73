-- Per distinct score, the churners and others at that score, at or above it, and in all.
SELECT score, sum(churned) AS churners, sum(1 - churned) AS others, sum(churners) OVER falling AS tp,
       sum(others) OVER falling AS fp, nullif(sum(churners) OVER (), 0) AS all_churners,
       nullif(sum(others) OVER (), 0) AS all_others
FROM ${decided_cases} GROUP BY score WINDOW falling AS (ORDER BY score DESC)
