-- Every channel's carry-over rate, its narrowest 94% interval and its weights.
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY market_id, channel) * 94 // 100 AS span FROM media_draws),
intervals AS (SELECT *, lead(alpha, span) OVER (PARTITION BY market_id, channel ORDER BY alpha) AS high FROM counted),
channels AS (
    SELECT market_id, channel, count(*) AS draws, avg(alpha) AS alpha_mean,
           first(alpha ORDER BY round(high - alpha, 9) NULLS LAST, alpha) AS alpha_low,
           first(high ORDER BY round(high - alpha, 9) NULLS LAST, alpha) AS alpha_high
    FROM intervals GROUP BY market_id, channel
)
SELECT *, [alpha_mean ** age * (1 - alpha_mean) / (1 - alpha_mean ** 8) FOR age IN range(8)] AS decay FROM channels
