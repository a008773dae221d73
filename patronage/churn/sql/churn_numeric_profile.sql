-- Four measures among churned and retained accounts.
WITH cells AS (
    SELECT (churn = 'Yes')::INT AS churned,
           unnest(['tenure', 'monthly_charges', 'total_charges', 'num_services']) AS measure,
           unnest([tenure, monthly_charges, total_charges,
                   len([service FOR service IN [phone_service, multiple_lines, online_security, online_backup,
                        device_protection, tech_support, streaming_tv, streaming_movies] IF service = 'Yes'])]) AS value
    FROM ${valid_subscribers}
), correlations AS (
    SELECT measure, nullif(corr(value, churned), 'nan'::DOUBLE) AS correlation FROM cells GROUP BY measure
)
SELECT measure, churned, count(*) AS accounts, avg(value) AS mean_value, median(value) AS median_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value,
       max(correlation) AS churn_correlation
FROM cells JOIN correlations USING (measure) GROUP BY measure, churned
