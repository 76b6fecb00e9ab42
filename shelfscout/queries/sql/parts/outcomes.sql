SELECT r.*, if(tidied = '', 'blank', coalesce(way, 'none')) AS outcome, coalesce(found, 0) AS total
FROM logged_requests AS r
LEFT JOIN (SELECT request_id, 'fts' AS way, count(*) AS found FROM request_matches GROUP BY ALL
           UNION ALL
           SELECT request_id, 'fuzzy', count(*)
           FROM fuzzy_candidates GROUP BY ALL) USING (request_id)
