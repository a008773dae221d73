-- The case nearest the target of each score band.
WITH cases AS ${scored_cases}, bands AS (
    SELECT unnest(['high', 'medium', 'low']) AS band, unnest([p[4], p[2], 0]) AS low, unnest([1, p[3], p[1]]) AS high,
           unnest([p[4], (p[2] + p[3]) / 2, p[1]]) AS target
    FROM (SELECT quantile_cont(score, [0.05, 0.45, 0.55, 0.95]) AS p FROM cases)
)
SELECT band, count(*) OVER (PARTITION BY band) AS band_cases, target, case_id, score
FROM bands JOIN cases ON score BETWEEN low AND high
QUALIFY row_number() OVER (PARTITION BY band ORDER BY round(abs(score - target), 9), case_id) = 1
