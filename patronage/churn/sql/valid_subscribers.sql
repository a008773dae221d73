-- The accounts that keep every rule, with their total charges as a number.
SELECT * FROM (
    SELECT * REPLACE (CASE WHEN regexp_full_match(trim(total_charges, ' '), '-?[0-9]+(\.[0-9]+)?')
                           THEN try_cast(total_charges AS DOUBLE) WHEN tenure = 0 THEN 0 END AS total_charges)
    FROM subscribers
) WHERE tenure BETWEEN 0 AND 72 AND monthly_charges > 0 AND total_charges IS NOT NULL
