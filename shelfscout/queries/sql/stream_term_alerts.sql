-- with asked = term_requests
-- with catalog = written_changes
SELECT change_id, term_id, product_id, rank
FROM probe_terms JOIN ranks ON q = term JOIN catalog USING (id)
