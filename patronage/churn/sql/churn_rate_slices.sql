-- Size and churn rate of every slice.
WITH sliced AS (
    SELECT churn = 'Yes' AS lost,
           unnest(['all', 'contract', 'internet_service', 'payment_method', 'senior_citizen', 'tenure_band',
                   'tenure_stage', 'num_services']) AS dimension,
           unnest(['all', contract, internet_service, payment_method, senior_citizen::VARCHAR,
                   if(tenure >= 0, ['0-12', '13-24', '25-36', '37-48', '49-60', '61-72']
                                   [greatest(1, (tenure + 11) // 12)], NULL),
                   CASE WHEN tenure < 0 THEN NULL WHEN tenure <= 12 THEN 'New' WHEN tenure <= 36 THEN 'Developing'
                        WHEN tenure <= 72 THEN 'Loyal' END,
                   len([service FOR service IN [phone_service, multiple_lines, online_security, online_backup,
                        device_protection, tech_support, streaming_tv, streaming_movies] IF service = 'Yes'])::VARCHAR
           ]) AS label
    FROM subscribers
)
SELECT dimension, coalesce(label, 'Unknown') AS slice, count(*) AS accounts, count(*) FILTER (lost) AS churned,
       churned / accounts AS churn_rate, accounts / (SELECT count(*) FROM subscribers) AS account_share
FROM sliced GROUP BY dimension, slice
