-- with asked = term_requests
SELECT term_id, id FROM probe_terms JOIN matched ON q = term
