-- with asked = graded_pairs
WITH places AS (
    SELECT q, gain, rank,
           row_number() OVER (PARTITION BY q ORDER BY rank DESC NULLS LAST, in_stock DESC, name, id)
               AS place,
           row_number() OVER (PARTITION BY q ORDER BY gain DESC) AS ideal_place
    FROM graded_pairs JOIN products USING (id) LEFT JOIN ranks USING (q, id)
)
SELECT q, count(*) AS judged, count(rank) AS matched,
       sum(if(rank IS NOT NULL AND place <= 10, gain / log2(place + 1), 0))
           / nullif(sum(if(ideal_place <= 10, gain / log2(ideal_place + 1), 0)), 0) AS ndcg
FROM places
GROUP BY ALL
