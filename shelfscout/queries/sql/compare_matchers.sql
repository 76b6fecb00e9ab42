-- with asked = term_requests
SELECT term_id, term,
       (SELECT count(*) FROM substring_matches AS s WHERE s.term_id = t.term_id) AS substring_rows,
       (SELECT count(*) FROM matched WHERE q = term) AS fulltext_rows,
       (SELECT count(*) FROM substring_matches AS s JOIN matched USING (id)
        WHERE s.term_id = t.term_id AND q = term) AS both_rows,
       (SELECT count(*) FROM products) AS catalog_rows
FROM probe_terms AS t
