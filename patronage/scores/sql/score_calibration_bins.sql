-- Predicted against observed churn in equal-width and equal-count bins.
WITH cases AS (
    SELECT *, quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) OVER () AS deciles,
           min(score) OVER () AS lowest, avg(churned) OVER () AS overall
    FROM ${decided_cases}
), cut AS (
    SELECT *, unnest(['uniform', 'quantile']) AS binning,
           unnest([[tenth / 10 FOR tenth IN range(1, 10)],
                   [edge FOR edge IN list_distinct(deciles) IF edge > lowest]]) AS edges
    FROM cases
), bins AS (
    SELECT binning, len([edge FOR edge IN edges IF edge < score])::INT + 1 AS bin_no, count(*) AS cases,
           avg(score) AS mean_score, avg(churned) AS churn_rate, churn_rate / nullif(max(overall), 0) AS lift
    FROM cut GROUP BY 1, 2
)
SELECT *, sum(cases * abs(mean_score - churn_rate)) OVER same / sum(cases) OVER same AS ece
FROM bins WINDOW same AS (PARTITION BY binning)
