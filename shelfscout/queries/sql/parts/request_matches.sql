SELECT request_id, q, max_hits, p.*
FROM asked JOIN matched USING (q) JOIN catalog AS p USING (id)
WHERE asked.category IS NULL OR asked.category = p.category
