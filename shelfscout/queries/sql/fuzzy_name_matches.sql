-- with asked = term_requests
SELECT term_id, name, similarity::FLOAT AS similarity
FROM probe_terms JOIN similarities AS s ON q = term
WHERE s.similarity >= 0.4
