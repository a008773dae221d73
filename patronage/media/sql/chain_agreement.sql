-- R-hat of every parameter.
WITH chains AS (
    SELECT market_id, channel, parameter_name, count(*) AS n, avg(value) AS centre, var_samp(value) AS variance,
           min(value) < max(value) AS moves
    FROM media_draws UNPIVOT (value FOR parameter_name IN (alpha, lam, beta))
    GROUP BY market_id, channel, parameter_name, chain_no
)
SELECT market_id, channel, parameter_name, count(*) AS chains, sum(n)::BIGINT AS draws,
       if(min(n) > 1 AND bool_or(moves), sqrt((avg(n) - 1) / avg(n) + var_samp(centre) / avg(variance)), NULL) AS rhat,
       coalesce(rhat < 1.05, true) AS rhat_ok
FROM chains GROUP BY market_id, channel, parameter_name
