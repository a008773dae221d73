-- The ROC curve at eleven false-positive rates: every score level counts as far as it fits in.
SELECT fpr_pct,
       sum(churners * if(others = 0, (100 * fp <= fpr_pct * all_others)::INT,
                         greatest(0, least(1, (fpr_pct * all_others / 100 - fp + others) / others))))
           / max(all_churners) AS tpr
FROM (SELECT *, unnest(range(0, 101, 10))::INT AS fpr_pct FROM ${score_levels}) GROUP BY fpr_pct
