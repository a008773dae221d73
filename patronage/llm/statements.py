"""DuckDB reference queries for the corpus jobs with exactly defined output. Tests compare the jobs against them."""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

URL_VERDICTS_SQL = """
WITH located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
ruled AS (
    SELECT *, CASE
        WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
        WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
        WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
        WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule,
        list_filter(['casino', 'poker', 'pills', 'spam', 'bets', 'ads'],
                    lambda word: list_contains(regexp_extract_all(host, '[a-z0-9]+'), word))[1] AS unwanted
    FROM located)
SELECT page_id, host, path, rule,
       if(coalesce(rule IN ('net/', 'example.com/de/'), unwanted IS NOT NULL), 'block', 'allow') AS verdict,
       if(rule IS NULL, '*^' || unwanted || '^*', NULL) AS host_pattern
FROM ruled
"""

# Covers the source mix except for the sampling step. Each pass caps targets at three times the source size.
SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, sum(sum(size)) OVER () AS budget,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
shared AS (
    SELECT *, 0 AS pass, (budget * weight / sum(weight) OVER ())::DOUBLE AS target FROM sources
    UNION ALL
    SELECT source, source_size, budget, weight, pass + 1,
           if(is_full, 3 * source_size, (budget - sum(3 * source_size * is_full::INT) OVER ())
                                        * weight / sum(weight * (NOT is_full)::INT) OVER ())
    FROM (SELECT *, target >= 3 * source_size AS is_full FROM shared)
    QUALIFY bool_or(target > 3 * source_size) OVER ())
SELECT doc_id, size, source_size, target
FROM sized JOIN (FROM shared QUALIFY pass = max(pass) OVER ()) AS last ON sized.source IS NOT DISTINCT FROM last.source
"""

# A node is represented by its list of turns; its subtree is every node with that list as a prefix.
CONVERSATION_PREFIXES_SQL = """
WITH whole AS (
    SELECT conv_id, list({'role': role, 'text': text} ORDER BY turn NULLS FIRST, role, sha256(text)) AS turns
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    GROUP BY conv_id),
nodes AS (
    SELECT turns[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           bool_and(depth = len(turns)) AS is_leaf,
           string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (depth = len(turns)) AS ends
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM whole)
    GROUP BY ALL),
subtrees AS (
    SELECT prefix[:above] AS prefix, count(*) FILTER (depth = above + 1) AS n_children,
           count(*) FILTER (is_leaf) AS n_leaves,
           sum((n_convs - 1) * coalesce(strlen(prefix[-1].text), 0))::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM nodes)
    GROUP BY 1)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, n_children, n_leaves, saved_tokens,
       sha256(coalesce(node.ends, '')) AS ends_sha256
FROM nodes AS node JOIN subtrees USING (prefix)
LEFT JOIN nodes AS parent ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[:node.depth - 1]
"""
