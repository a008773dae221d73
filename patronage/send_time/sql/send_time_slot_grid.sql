-- Every profile at every weekly slot.
WITH hours AS (SELECT *, unnest(range(24))::INT AS send_hour FROM ${send_time_profiles}),
slots AS (SELECT *, unnest(range(7))::INT AS send_dow FROM hours)
SELECT *, (send_dow IN (5, 6))::INT AS is_weekend, (send_hour BETWEEN 9 AND 17)::INT AS is_business_hours,
       least(abs(send_hour - modal_purchase_hour), 24 - abs(send_hour - modal_purchase_hour)) AS hour_delta_from_modal,
       (send_dow = modal_purchase_dow)::INT AS dow_match,
       -- Typical open rates for the hours 0 to 23.
       [0.17, 0.15, 0.13, 0.12, 0.12, 0.14, 0.19, 0.24, 0.28, 0.32, 0.34, 0.33,
        0.31, 0.29, 0.28, 0.27, 0.26, 0.25, 0.28, 0.27, 0.26, 0.24, 0.22, 0.19][send_hour + 1]::DOUBLE
           AS industry_open_rate_by_hour,
       send_hour * purchase_hour_entropy AS hour_x_entropy, recency_days * frequency AS recency_x_frequency
FROM slots
