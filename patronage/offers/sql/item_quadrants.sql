-- Every viewed item's quadrant and sales rank.
WITH items AS (
    SELECT item_id, count(*) FILTER (is_view) AS views, count(*) FILTER (is_purchase) AS purchases,
           purchases / views AS conversion_rate
    FROM ${distinct_events} GROUP BY item_id HAVING views > 0
)
SELECT *, ['Dead Stock', 'Browsers'' Picks', 'Hidden Gems', 'Stars']
          [1 + (views > median(views) OVER ())::INT + 2 * (conversion_rate > median(conversion_rate) OVER ())::INT]
              AS quadrant,
       row_number() OVER (ORDER BY purchases DESC, item_id) AS sales_rank
FROM items
