-- The four risk tiers.
SELECT risk_tier, count(score) AS cases, coalesce(avg(score), 0) AS mean_score, coalesce(avg(tenure), 0) AS mean_tenure,
       coalesce(avg(monthly_charges), 0) AS mean_monthly_charges, coalesce(sum(monthly_charges), 0) AS charges_at_risk,
       avg(score) FILTER (coalesce(contract, '') NOT IN ('One year', 'Two year')) AS monthly_score,
       avg(score) FILTER (contract = 'One year') AS one_year_score,
       avg(score) FILTER (contract = 'Two year') AS two_year_score
FROM (VALUES ('High Risk', 0.6, 1), ('Medium-High Risk', 0.4, 0.6),
             ('Medium-Low Risk', 0.2, 0.4), ('Low Risk', -1, 0.2)) AS tiers(risk_tier, above, up_to)
LEFT JOIN ${scored_cases} ON score > above AND score <= up_to GROUP BY risk_tier
