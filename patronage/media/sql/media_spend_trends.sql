-- The line and correlation of revenue on each channel's spend.
SELECT market_id, channel, count(*) AS weeks, sum(spend) AS total_spend,
       if(min(spend) < max(spend), regr_slope(revenue, spend), NULL) AS slope,
       if(min(spend) < max(spend), regr_intercept(revenue, spend), NULL) AS intercept,
       if(min(spend) < max(spend) AND min(revenue) < max(revenue), corr(revenue, spend), NULL) AS correlation
FROM ${channel_weeks} GROUP BY market_id, channel
