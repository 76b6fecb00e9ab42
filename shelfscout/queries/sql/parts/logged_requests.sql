SELECT DISTINCT request_id, session_id, requested_at, q,
       nullif(category, '') AS category,
       greatest(coalesce(max_hits, 20), 0) AS max_hits,
       trim(regexp_replace(lower(coalesce(q, '')), '[\s\v\x85\pZ]+', ' ', 'g')) AS tidied
FROM search_requests
