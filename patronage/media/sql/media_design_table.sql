-- The weekly data with trend, seasons and split.
SELECT *, (row_number() OVER (PARTITION BY market_id ORDER BY date_week) - 1)::INT AS week_index,
       week_index / greatest(count(*) OVER (PARTITION BY market_id) - 1, 1) AS t,
       round(sin(2 * pi() * week_index / 52), 9) AS sin_1, round(cos(2 * pi() * week_index / 52), 9) AS cos_1,
       round(sin(4 * pi() * week_index / 52), 9) AS sin_2, round(cos(4 * pi() * week_index / 52), 9) AS cos_2,
       if(week_index < 156, 'train', 'test') AS split
FROM media_weeks
