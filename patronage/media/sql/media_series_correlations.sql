-- Pearson's correlation of every two weekly series of a market.
WITH cells AS (
    FROM media_weeks UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (market_id, date_week, event_flag))))
)
SELECT market_id, a.measure AS measure_a, b.measure AS measure_b,
       nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b USING (market_id, date_week) WHERE a.measure < b.measure GROUP BY ALL
