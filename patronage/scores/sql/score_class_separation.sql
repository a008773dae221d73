-- The Kolmogorov-Smirnov gap, where it peaks, and its asymptotic p-value.
WITH peak AS (
    SELECT coalesce(all_churners, 0)::BIGINT AS churners, coalesce(all_others, 0)::BIGINT AS retained,
           abs(tp / all_churners - fp / all_others) AS ks, if(ks IS NULL, NULL, score) AS ks_score
    FROM ${score_levels} ORDER BY round(ks, 12) DESC, score DESC LIMIT 1
)
SELECT *, if(ks = 0, 1, list_sum([2 * (-1) ** (k - 1) * exp(-2 * (k * ks) ** 2 / (1 / churners + 1 / retained))
                                  FOR k IN range(1, 10001)])) AS p_value
FROM peak
