SELECT lexeme, id, list(pos ORDER BY pos) AS positions,
       string_agg(weight, '' ORDER BY pos) AS weights
FROM entries
GROUP BY ALL
