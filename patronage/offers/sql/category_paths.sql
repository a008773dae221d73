-- Status, root, depth and path of every category.
SELECT category_id,
       CASE WHEN above IS NULL THEN 'rooted' WHEN list_contains(lineage, above) THEN 'cycle'
            ELSE 'orphan' END AS status,
       if(above IS NULL, lineage[1], NULL) AS root_id, if(above IS NULL, len(lineage), NULL)::INT AS depth,
       if(above IS NULL, lineage, NULL) AS path
FROM ${category_walks}
