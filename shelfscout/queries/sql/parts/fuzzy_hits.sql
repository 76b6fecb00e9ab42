SELECT *, 'fuzzy' AS source,
       (row_number() OVER (PARTITION BY request_id ORDER BY rank DESC, name, id))::INTEGER AS pos
FROM fuzzy_candidates
QUALIFY pos <= max_hits
