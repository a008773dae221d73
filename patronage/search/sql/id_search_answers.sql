-- What each typed customer id finds in both directories.
SELECT request_id, directory, search_text, coalesce(matches, 0) AS matches, coalesce(suggestions, []) AS suggestions,
       exact_id
FROM (SELECT request_id, unnest(['customer', 'visitor']) AS directory, trim(typed_id, ' ') AS search_text
      FROM scoring_requests WHERE request_kind = 'customer')
LEFT JOIN ${id_search_index} USING (directory, search_text)
