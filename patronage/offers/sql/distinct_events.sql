-- Every shop event once, with its kind as flags and its day counted from 1.
SELECT *, event_type = 'view' AS is_view, event_type = 'addtocart' AS is_cart,
       event_type = 'transaction' AS is_purchase,
       epoch_ms(event_ms)::DATE - epoch_ms(min(event_ms) OVER ())::DATE + 1 AS day_no, max(event_ms) OVER () AS now_ms
FROM (SELECT DISTINCT * FROM visitor_events)
