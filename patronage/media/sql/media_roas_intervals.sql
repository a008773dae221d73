-- Mean return on spend with its narrowest 94% interval.
WITH returns AS (
    SELECT market_id, channel, sum(spend) AS spent, sum(amount) AS earned,
           coalesce(earned / nullif(spent, 0), 0) AS roas,
           count(*) OVER (PARTITION BY market_id, channel) * 94 // 100 AS span
    FROM ${draw_contributions} GROUP BY market_id, channel, chain_no, draw_no
), intervals AS (
    SELECT *, lead(roas, span) OVER (PARTITION BY market_id, channel ORDER BY roas) AS high FROM returns
)
SELECT market_id, channel, max(spent) AS total_spend, avg(earned) AS total_contribution, avg(roas) AS roas_mean,
       first(roas ORDER BY high - roas NULLS LAST, roas) AS roas_low,
       first(high ORDER BY high - roas NULLS LAST, roas) AS roas_high,
       row_number() OVER (PARTITION BY market_id ORDER BY roas_mean DESC, channel) = 1 AS most_efficient
FROM intervals GROUP BY market_id, channel
