WITH seen AS (
    SELECT q, grp, id, count(DISTINCT clause) FILTER (NOT negated) AS held,
           bool_or(negated) AS barred
    FROM occurrences
    GROUP BY ALL
)
SELECT q, id FROM seen JOIN query_groups USING (q, grp) WHERE held = wanted AND NOT barred
UNION
SELECT q, id
FROM (SELECT q, grp, id FROM query_groups JOIN catalog ON wanted = 0)
ANTI JOIN seen USING (q, grp, id)
