-- Each account's five nearest others with the same contract and internet service, and whether they left.
WITH accounts AS (
    SELECT subscriber_id, churn,
           [contract_monthly, contract_one_year, contract_two_year, internet_dsl, internet_fiber, internet_none] AS kind,
           [coalesce(tenure / nullif(stddev_pop(tenure) OVER (), 0), 0),
            coalesce(monthly_charges / nullif(stddev_pop(monthly_charges) OVER (), 0), 0),
            coalesce(total_charges / nullif(stddev_pop(total_charges) OVER (), 0), 0)] AS location
    FROM ${churn_clean_subscribers}),
pairs AS (
    SELECT own.subscriber_id, other.subscriber_id AS neighbour_id,
           round(list_distance(own.location, other.location), 9) AS distance, other.churn AS neighbour_churn
    FROM accounts AS own JOIN accounts AS other ON own.kind = other.kind AND own.subscriber_id <> other.subscriber_id)
SELECT subscriber_id, row_number() OVER (PARTITION BY subscriber_id ORDER BY distance, neighbour_id)::INT AS neighbour_rank,
       neighbour_id, distance, neighbour_churn
FROM pairs
QUALIFY neighbour_rank <= 5
