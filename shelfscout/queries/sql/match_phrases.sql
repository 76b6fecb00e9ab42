-- with asked = term_requests
WITH phrases AS (
    SELECT term_id, lexeme, pos - min(pos) OVER whole AS shift, count(*) OVER whole AS terms
    FROM probe_terms JOIN placed ON text = term
    WINDOW whole AS (PARTITION BY term_id)
), found AS (
    SELECT term_id, id, terms, pos - shift AS low, bool_and(weight = 'A') AS within_name
    FROM phrases JOIN entries USING (lexeme)
    GROUP BY ALL
    HAVING count(*) = terms
)
SELECT term_id, id, list(low ORDER BY low) AS starts, bool_or(within_name) AS in_name
FROM found
GROUP BY ALL
