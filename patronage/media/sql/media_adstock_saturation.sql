-- Carried-over, saturated and steady-state spend under the mean parameters.
WITH carried AS (
    SELECT *, list_sum([recent[age + 1] * alpha ** age FOR age IN range(len(recent))])
              / list_sum([alpha ** age FOR age IN range(8)]) AS adstock
    FROM ${channel_weeks} JOIN ${mean_parameters} USING (market_id, channel)
)
SELECT market_id, date_week, channel, spend, adstock, adstock / (adstock + lam) AS saturated,
       x / (1 - least(alpha, 0.99)) AS steady_state
FROM carried
