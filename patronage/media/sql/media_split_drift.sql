-- Every series in the training and the test weeks.
WITH sides AS (
    SELECT market_id, series, split, avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS low, max(value) AS high
    FROM ${media_design_table} UNPIVOT INCLUDE NULLS (value FOR series IN (
        revenue, tv_spend, ooh_spend, print_spend, facebook_spend, search_spend, newsletter_sends, competitor_index))
    GROUP BY ALL
)
SELECT market_id, series, a.mean AS train_mean, a.std AS train_std, a.low AS train_min, a.high AS train_max,
       b.mean AS test_mean, b.std AS test_std, b.low AS test_min, b.high AS test_max,
       100 * (b.mean - a.mean) / nullif(a.mean, 0) AS mean_diff_pct
FROM sides AS a JOIN sides AS b USING (market_id, series) WHERE a.split = 'train' AND b.split = 'test'
