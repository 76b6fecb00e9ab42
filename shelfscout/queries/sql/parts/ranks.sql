WITH wanted_occurrences AS (
    SELECT * FROM occurrences SEMI JOIN matched USING (q, id) WHERE NOT negated
), next_ends AS (
    SELECT q, id, grp, opening.low, later.clause, min(later.high) AS high
    FROM wanted_occurrences AS opening JOIN wanted_occurrences AS later USING (q, id, grp)
    WHERE later.low >= opening.low
    GROUP BY ALL
), spans AS (
    SELECT DISTINCT q, id, low, max(high) AS high
    FROM next_ends JOIN query_groups USING (q, grp)
    GROUP BY q, id, grp, low, wanted
    HAVING count(*) = wanted
), covers AS (
    SELECT * FROM spans AS s
    WHERE NOT EXISTS (
        SELECT 1 FROM spans AS t
        WHERE t.q = s.q AND t.id = s.id AND t.low >= s.low AND t.high <= s.high
          AND t.high - t.low < s.high - s.low)
), scores AS (
    SELECT q, id,
           count(*) / sum(MAP {'A': 1, 'B': 2.5, 'C': 5, 'D': 10}[weight]::DOUBLE)
               / (2 + high - low - count(*)) AS score
    FROM covers
    JOIN (SELECT DISTINCT q, lexeme FROM clauses WHERE NOT negated) USING (q)
    JOIN entries USING (id, lexeme)
    WHERE pos BETWEEN low AND high
    GROUP BY q, id, low, high
)
SELECT q, id, coalesce(sum(score), 0)::FLOAT AS rank
FROM matched LEFT JOIN scores USING (q, id)
GROUP BY ALL
