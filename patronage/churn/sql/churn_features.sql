-- The encoded accounts with the seven derived features.
SELECT * EXCLUDE (gender, churn), greatest(partner, dependents) AS has_family,
       phone_service + multiple_lines + online_security + online_backup + device_protection + tech_support
           + streaming_tv + streaming_movies AS num_services,
       monthly_charges / (tenure + 1) AS monthly_per_tenure,
       round(monthly_charges * tenure - total_charges, 6) AS total_charges_gap, contract_monthly AS is_month_to_month,
       internet_fiber AS is_fiber_optic, payment_electronic AS is_electronic_check, churn
FROM ${churn_clean_subscribers}
