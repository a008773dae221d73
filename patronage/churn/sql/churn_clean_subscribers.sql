-- The valid accounts, encoded as numbers.
SELECT subscriber_id, if(gender = 'Male', 1, 0) AS gender, senior_citizen, if(partner = 'Yes', 1, 0) AS partner,
       if(dependents = 'Yes', 1, 0) AS dependents, tenure, if(phone_service = 'Yes', 1, 0) AS phone_service,
       if(multiple_lines = 'Yes', 1, 0) AS multiple_lines, if(paperless_billing = 'Yes', 1, 0) AS paperless_billing,
       monthly_charges, total_charges, if(internet_service = 'DSL', 1, 0) AS internet_dsl,
       if(internet_service = 'Fiber optic', 1, 0) AS internet_fiber, if(internet_service = 'No', 1, 0) AS internet_none,
       if(contract = 'Month-to-month', 1, 0) AS contract_monthly, if(contract = 'One year', 1, 0) AS contract_one_year,
       if(contract = 'Two year', 1, 0) AS contract_two_year,
       if(payment_method = 'Bank transfer (automatic)', 1, 0) AS payment_bank,
       if(payment_method = 'Credit card (automatic)', 1, 0) AS payment_card,
       if(payment_method = 'Electronic check', 1, 0) AS payment_electronic,
       if(payment_method = 'Mailed check', 1, 0) AS payment_mailed,
       if(online_security = 'Yes', 1, 0) AS online_security, if(online_backup = 'Yes', 1, 0) AS online_backup,
       if(device_protection = 'Yes', 1, 0) AS device_protection, if(tech_support = 'Yes', 1, 0) AS tech_support,
       if(streaming_tv = 'Yes', 1, 0) AS streaming_tv, if(streaming_movies = 'Yes', 1, 0) AS streaming_movies,
       if(churn = 'Yes', 1, 0) AS churn
FROM ${valid_subscribers}
