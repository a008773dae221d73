-- The longest walk upward from every category that passes no category twice, and the parent at which it stops.
WITH RECURSIVE walks(category_id, lineage, above) AS (
    SELECT category_id, [category_id], parent_id FROM category_tree
    UNION ALL
    SELECT walks.category_id, list_prepend(above, lineage), parent_id
    FROM walks JOIN category_tree ON category_tree.category_id = above WHERE NOT list_contains(lineage, above)
)
SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY len(lineage) DESC) = 1
