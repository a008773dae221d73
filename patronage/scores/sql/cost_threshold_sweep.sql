-- The cost of every threshold under four pairs of error costs.
WITH errors AS (
    SELECT threshold_pct, count(*) FILTER (churned = 1 AND score < threshold_pct / 100) AS missed,
           count(*) FILTER (churned = 0 AND score >= threshold_pct / 100) AS false_alarms,
           count(*) FILTER (churned = 1) AS churners
    FROM (SELECT *, unnest(range(10, 91))::INT AS threshold_pct FROM ${decided_cases}) GROUP BY threshold_pct
)
SELECT miss_cost, alarm_cost, threshold_pct, missed, false_alarms,
       missed * miss_cost + false_alarms * alarm_cost AS total_cost, churners * miss_cost - total_cost AS saving,
       row_number() OVER (PARTITION BY miss_cost, alarm_cost ORDER BY total_cost, threshold_pct) = 1 AS is_best
FROM (SELECT *, unnest([200, 200, 200, 100]) AS miss_cost, unnest([20, 10, 50, 20]) AS alarm_cost FROM errors)
