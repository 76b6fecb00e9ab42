WITH starts AS (
    SELECT DISTINCT left(word, n) AS typed
    FROM (SELECT unnest(regexp_extract_all(folded, '[\pL\pN]+')) AS word FROM distinct_names),
         generate_series(1, 4) AS lengths (n)
)
SELECT typed,
       list(name ORDER BY CASE WHEN starts_with(folded, typed) THEN 0
                               WHEN contains(folded, ' ' || typed) THEN 1
                               ELSE 2 END, name_length, name)[:8] AS names,
       count(*) AS candidates
FROM starts JOIN distinct_names ON contains(folded, typed)
GROUP BY typed
