-- The drift of every refresh from the training snapshot. A null date marks the snapshot itself.
WITH states AS (SELECT DISTINCT * FROM subscriber_refreshes UNION ALL BY NAME SELECT * FROM subscribers), edges AS (
    SELECT unnest(['tenure', 'charges', 'contract']) AS feature,
           unnest([quantile_cont(tenure, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]),
                   quantile_cont(monthly_charges, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]), [1]]) AS cuts
    FROM subscribers
), cells AS (
    SELECT refresh_date, unnest(['tenure', 'charges', 'contract']) AS feature,
           unnest([tenure, monthly_charges, (contract = 'Month-to-month')::INT]) AS value
    FROM states
), counts AS (
    SELECT refresh_date, feature, count(*) AS n, histogram(len([cut FOR cut IN cuts IF cut <= value])) AS bins
    FROM cells JOIN edges USING (feature) GROUP BY refresh_date, feature
), shares AS (
    SELECT refresh_date, feature, bin, coalesce(bins[bin], 0) / n AS share
    FROM (SELECT *, unnest(range(10)) AS bin FROM counts)
), terms AS (
    SELECT c.refresh_date, feature, (c.share - b.share) * ln((c.share + 1e-8) / (b.share + 1e-8)) AS term
    FROM shares AS c JOIN shares AS b USING (feature, bin) WHERE b.refresh_date IS NULL
), drift AS (
    SELECT refresh_date, sum(term) FILTER (feature = 'tenure') AS psi_tenure,
           sum(term) FILTER (feature = 'charges') AS psi_charges,
           sum(term) FILTER (feature = 'contract') AS psi_contract
    FROM terms GROUP BY refresh_date
), summary AS (
    SELECT refresh_date, count(*) AS accounts,
           count(DISTINCT contract) FILTER (contract NOT IN (SELECT contract FROM subscribers))
           + count(DISTINCT payment_method) FILTER (
               payment_method NOT IN (SELECT payment_method FROM subscribers WHERE payment_method IS NOT NULL))
               AS new_levels,
           avg((churn = 'Yes')::INT) - (SELECT avg((churn = 'Yes')::INT) FROM subscribers) AS churn_shift
    FROM states GROUP BY refresh_date
)
SELECT refresh_date, accounts, psi_tenure, psi_charges, psi_contract, new_levels, churn_shift,
       CASE WHEN greatest(psi_tenure, psi_charges, psi_contract) > 0.2 OR new_levels > 0 THEN 'retrain'
            WHEN abs(churn_shift) > 0.05 THEN 'recalibrate'
            WHEN greatest(psi_tenure, psi_charges, psi_contract) > 0.1 THEN 'watch' ELSE 'none' END AS action
FROM summary JOIN drift USING (refresh_date)
