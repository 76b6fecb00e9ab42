SELECT request_id, name,
       CASE WHEN n.folded LIKE typed || '%' ESCAPE '\' THEN 0
            WHEN n.folded LIKE '% ' || typed || '%' ESCAPE '\' THEN 1
            ELSE 2 END AS tier,
       (row_number() OVER (PARTITION BY request_id
           ORDER BY tier, name_length, name))::INTEGER AS pos
FROM (SELECT DISTINCT request_id, max_hits, lower(folded) AS typed
      FROM suggest_requests JOIN folds ON text = prefix
      WHERE regexp_matches(prefix, '[^\s\v\x85\pZ]'))
JOIN distinct_names AS n ON n.folded LIKE '%' || typed || '%' ESCAPE '\'
QUALIFY pos <= coalesce(max_hits, 8)
