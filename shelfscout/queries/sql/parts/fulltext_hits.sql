SELECT *, 'fts' AS source, (row_number() OVER hit_order)::INTEGER AS pos
FROM request_matches JOIN ranks USING (q, id)
WINDOW hit_order AS (PARTITION BY request_id ORDER BY rank DESC, in_stock DESC, name, id)
QUALIFY pos <= max_hits
