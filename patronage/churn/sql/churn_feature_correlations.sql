-- Every feature's class means and its correlation with churn.
SELECT feature, avg(value) FILTER (churn = 1) AS churned_mean, avg(value) FILTER (churn = 0) AS retained_mean,
       nullif(corr(value, churn), 'nan'::DOUBLE) AS correlation
FROM ${churn_features} UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (subscriber_id, churn))))
GROUP BY feature
