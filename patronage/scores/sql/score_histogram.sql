-- Cases per class in twenty equal-width score bins.
WITH binned AS (
    SELECT case_id, churned, len([edge FOR edge IN range(1, 20) IF edge / 20 < score]) + 1 AS bin_no
    FROM ${decided_cases}
)
SELECT churned, bin_no::INT AS bin_no, count(case_id) AS cases, bin_no / 20 AS score_up_to,
       cases / nullif(sum(cases) OVER (PARTITION BY churned), 0) AS class_share
FROM (SELECT (range // 20)::INT AS churned, range % 20 + 1 AS bin_no FROM range(40))
LEFT JOIN binned USING (churned, bin_no) GROUP BY churned, bin_no
