SELECT request_id,
       coalesce(list(lexeme ORDER BY pos) FILTER (pos IS NOT NULL), []) AS lexemes,
       coalesce(list(pos ORDER BY pos) FILTER (pos IS NOT NULL), []) AS positions
FROM logged_requests LEFT JOIN placed ON text = q
GROUP BY ALL
