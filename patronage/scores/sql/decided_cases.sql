-- The scored cases whose outcome is known.
SELECT * FROM ${scored_cases} WHERE churned IN (0, 1)
