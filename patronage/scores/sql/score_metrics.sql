-- Ranking, calibration and threshold metrics. The AUC comes from the rank-sum formula.
WITH levels AS ${score_levels}, ranked AS (
    SELECT *, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mean_rank,
           row_number() OVER (ORDER BY score DESC, case_id) <= ceil(count(*) OVER () / 5) AS in_top,
           avg(churned) OVER (ORDER BY score DESC) AS precision_here,
           if(min(churned) OVER () < max(churned) OVER (), churned, NULL) AS mixed
    FROM ${decided_cases}
)
SELECT count(*) AS cases,
       (sum(mean_rank * mixed) - sum(mixed) * (sum(mixed) + 1) / 2) / sum(mixed) / sum(1 - mixed) AS auc,
       avg(precision_here) FILTER (mixed = 1) AS average_precision, avg((score - churned) ** 2) AS brier,
       (SELECT max(abs(levels.tp / all_churners - levels.fp / all_others)) FROM levels) AS ks,
       count(*) FILTER (score >= 0.5 AND churned = 1) AS tp, count(*) FILTER (score >= 0.5 AND churned = 0) AS fp,
       count(*) FILTER (score < 0.5 AND churned = 1) AS fn, count(*) FILTER (score < 0.5 AND churned = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_half, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_half,
       coalesce(2 * precision_half * recall_half / nullif(precision_half + recall_half, 0), 0) AS f1_half,
       avg(mixed) FILTER (in_top) / avg(mixed) AS top_lift, sum(mixed) FILTER (in_top) / sum(mixed) AS top_capture
FROM ranked
