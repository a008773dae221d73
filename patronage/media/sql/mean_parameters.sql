-- Each channel's parameters averaged over its draws.
SELECT market_id, channel, avg(alpha) AS alpha, avg(lam) AS lam, avg(beta) AS beta FROM media_draws GROUP BY ALL
