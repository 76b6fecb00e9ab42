SELECT term_id AS request_id, term AS q, NULL::VARCHAR AS category FROM probe_terms
