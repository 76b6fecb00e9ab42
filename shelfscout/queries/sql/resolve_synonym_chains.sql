WITH RECURSIVE moving AS (
    SELECT * FROM parsed_rules WHERE status = 'active' AND source <> target
), walks AS (
    SELECT line_no, target AS reached, 1 AS hops FROM moving
    UNION ALL
    SELECT walks.line_no, target, hops + 1
    FROM walks JOIN moving ON source = reached
    WHERE hops <= (SELECT count(*) FROM moving)
)
SELECT line_no, source, reached AS final_target, hops, hops IS NULL AS cyclic
FROM moving LEFT JOIN (SELECT * FROM walks ANTI JOIN moving ON source = reached) USING (line_no)
