SELECT q,
       (dense_rank() OVER (PARTITION BY q ORDER BY alternative))::INTEGER AS grp,
       (dense_rank() OVER (PARTITION BY q, alternative ORDER BY item))::INTEGER AS clause,
       pos - min(pos) OVER (PARTITION BY q, item) AS shift,
       lexeme,
       starts_with(text, '-') AS negated,
       count(*) OVER (PARTITION BY q, item) AS terms
FROM (SELECT *, count_if(is_or) OVER (PARTITION BY q ORDER BY item) AS alternative FROM query_items)
JOIN placed USING (text)
WHERE NOT is_or
