-- Every hour's views, carts and purchases. How many of them came late depends on the order of arrival.
SELECT date_trunc('hour', epoch_ms(event_ms)) AS window_start, count(*) FILTER (is_view) AS views,
       count(*) FILTER (is_cart) AS carts, count(*) FILTER (is_purchase) AS purchases,
       coalesce(carts / nullif(views, 0), 0) AS cart_rate, coalesce(purchases / nullif(carts, 0), 0) AS purchase_rate
FROM ${distinct_events}
GROUP BY window_start
