SELECT request_id, q, max_hits, p.*, similarity::FLOAT AS rank
FROM asked JOIN similarities USING (q) JOIN catalog AS p USING (name)
WHERE similarity >= 0.4
  AND (asked.category IS NULL OR asked.category = p.category)
  AND request_id NOT IN (SELECT request_id FROM request_matches)
