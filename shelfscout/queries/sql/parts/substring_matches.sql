SELECT term_id, id,
       lower(name) LIKE '%' || lower(term) || '%' ESCAPE '\' AS in_name,
       coalesce(lower(description) LIKE '%' || lower(term) || '%' ESCAPE '\', false)
           AS in_description
FROM probe_terms, products
WHERE in_name OR in_description
