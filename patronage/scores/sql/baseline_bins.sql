-- Every scored case against each of the first month's ten bins: whether it falls in, and the bin's baseline share.
WITH cases AS (
    SELECT *, date_trunc('month', scored_at) = date_trunc('month', min(scored_at) OVER ()) AS in_baseline
    FROM ${scored_cases}
), cut AS (
    SELECT *, (SELECT quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) FROM cases WHERE in_baseline)
                  AS deciles, unnest(range(10)) AS bin
    FROM cases
), placed AS (
    SELECT *, (len([edge FOR edge IN deciles IF edge <= score]) = bin)::INT AS inside FROM cut
)
SELECT scored_at, score, bin, inside, avg(inside) FILTER (in_baseline) OVER (PARTITION BY bin) AS baseline_share
FROM placed
