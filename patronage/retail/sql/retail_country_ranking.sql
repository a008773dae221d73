-- The fifteen largest countries by lines and by customers.
SELECT country, count(*) AS line_count, count(*) / sum(count(*)) OVER () AS line_share,
       count(DISTINCT customer_id) AS customers,
       row_number() OVER (ORDER BY line_count DESC, country)::INT AS line_rank,
       row_number() OVER (ORDER BY customers DESC, country)::INT AS customer_rank
FROM retail_lines GROUP BY country
QUALIFY line_rank <= 15 OR customer_rank <= 15
