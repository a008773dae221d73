-- Pearson's coefficient of every two encoded columns.
WITH cells AS (UNPIVOT ${churn_clean_subscribers} ON COLUMNS(* EXCLUDE subscriber_id) INTO NAME feature VALUE x)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), round(corr(a.x, b.x), 9), NULL) AS correlation
FROM cells AS a JOIN cells AS b ON a.subscriber_id = b.subscriber_id AND a.feature < b.feature
GROUP BY ALL
