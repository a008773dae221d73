-- Every draw's contribution in every training week.
WITH carried AS (
    SELECT *, list_sum([recent[age + 1] * alpha ** age FOR age IN range(len(recent))])
              / list_sum([alpha ** age FOR age IN range(8)]) AS pressure
    FROM ${channel_weeks} JOIN media_draws USING (market_id, channel) WHERE split = 'train'
)
SELECT market_id, channel, chain_no, draw_no, date_week, revenue, spend, beta * pressure / (pressure + lam) AS amount
FROM carried
