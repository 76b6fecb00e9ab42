-- with asked = term_requests
SELECT term_id, id, rank FROM probe_terms JOIN ranks ON q = term
