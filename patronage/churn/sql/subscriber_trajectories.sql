-- Every valid state of every account, compared with the one before it.
WITH extracts AS (
    SELECT *, DATE '2023-01-01' AS refresh_date FROM subscribers
    UNION BY NAME
    FROM subscriber_refreshes WHERE refresh_date > DATE '2023-01-01'),
states AS (
    WITH subscribers AS (FROM extracts)
    SELECT subscriber_id, refresh_date AS as_of, monthly_charges,
           row_number() OVER (PARTITION BY subscriber_id ORDER BY refresh_date)::INT AS state_no,
           list_position(['Month-to-month', 'One year', 'Two year'], contract) AS term,
           list_filter(range(1, 9), lambda n: [phone_service, multiple_lines, online_security, online_backup,
                       device_protection, tech_support, streaming_tv, streaming_movies][n] = 'Yes') AS services
    FROM ${valid_subscribers}),
changes AS (
    SELECT now.subscriber_id, now.as_of, now.state_no, now.monthly_charges, len(now.services)::INT AS num_services,
           round(now.monthly_charges - was.monthly_charges, 6) AS charges_change,
           (len(now.services) - len(was.services))::INT AS services_change,
           charges_change * 91 / (now.as_of - was.as_of) AS quarterly_trend,
           (len(was.services) - len(list_intersect(was.services, now.services)))::INT AS dropped_services,
           dropped_services > 0 OR coalesce(now.term < was.term, false) AS downgraded
    FROM states AS now LEFT JOIN states AS was ON was.subscriber_id = now.subscriber_id AND was.state_no = now.state_no - 1)
SELECT *, (SELECT min(changes.as_of - earlier.as_of)::INT FROM changes AS earlier
           WHERE earlier.subscriber_id = changes.subscriber_id AND earlier.as_of <= changes.as_of AND earlier.downgraded
          ) AS days_since_downgrade
FROM changes
