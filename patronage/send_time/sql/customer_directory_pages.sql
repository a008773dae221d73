-- Pages of fifty customers, overall and per segment.
SELECT listing, customer_id, (row_number() OVER by_id - 1) // 50 + 1 AS page_no,
       ((row_number() OVER by_id - 1) % 50 + 1)::INT AS place, count(*) OVER (PARTITION BY listing) AS total,
       ceil(total / 50)::BIGINT AS total_pages
FROM (SELECT unnest(['all', rfm_segment]) AS listing, customer_id FROM ${rfm_segments})
WINDOW by_id AS (PARTITION BY listing ORDER BY customer_id)
