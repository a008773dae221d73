-- Churn rates by contract and internet service.
SELECT term AS contract, round(avg((churn = 'Yes')::INT) FILTER (internet_service = 'DSL'), 4) AS dsl,
       round(avg((churn = 'Yes')::INT) FILTER (internet_service = 'Fiber optic'), 4) AS fiber_optic,
       round(avg((churn = 'Yes')::INT) FILTER (internet_service NOT IN ('DSL', 'Fiber optic')), 4) AS no_internet
FROM (SELECT unnest(['Month-to-month', 'One year', 'Two year']) AS term)
LEFT JOIN ${valid_subscribers} ON term = if(contract IN ('One year', 'Two year'), contract, 'Month-to-month')
GROUP BY term
