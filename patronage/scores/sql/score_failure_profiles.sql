-- Missed churners and false alarms beside both classes and everyone.
WITH members AS (
    SELECT *, unnest(['missed', 'false_alarm', 'churned', 'retained', 'all']) AS case_group,
           unnest([churned = 1 AND score < 0.3, churned = 0 AND score > 0.7, churned = 1, churned = 0, true]) AS member
    FROM ${decided_cases}
)
SELECT case_group, count(*) AS cases, avg(score) AS mean_score, median(score) AS median_score,
       stddev_samp(score) AS std_score, median(tenure) AS median_tenure, median(monthly_charges) AS median_charges,
       avg(if(contract = 'Month-to-month', 1, 0)) AS monthly_share,
       avg(if(internet_service = 'Fiber optic', 1, 0)) AS fiber_share,
       avg(if(payment_method = 'Electronic check', 1, 0)) AS electronic_share,
       avg(if(senior_citizen = 1, 1, 0)) AS senior_share,
       [count(*) FILTER (tenure BETWEEN 0 AND 12), count(*) FILTER (tenure BETWEEN 13 AND 24),
        count(*) FILTER (tenure BETWEEN 25 AND 36), count(*) FILTER (tenure BETWEEN 37 AND 48),
        count(*) FILTER (tenure BETWEEN 49 AND 60), count(*) FILTER (tenure BETWEEN 61 AND 72)] AS tenure_counts
FROM members WHERE member GROUP BY case_group
