WITH pieces AS (
    SELECT text, place, piece, regexp_replace(piece, '[^\pL\pN]+$', '') AS word
    FROM folds,
         unnest(regexp_extract_all(lower(folded), '(?:\d(?:\.\d)+|[\pL\pN])+[^\pL\pN]*'))
             WITH ORDINALITY AS found (piece, place)
), linked AS (
    SELECT *, regexp_full_match(lag(piece, 1, '') OVER by_place || word, '\pL+-\pL+') AS continues
    FROM pieces
    WINDOW by_place AS (PARTITION BY text ORDER BY place)
), chains AS (
    SELECT text, chain, list(word ORDER BY place) AS words
    FROM (SELECT *, count_if(NOT continues) OVER (PARTITION BY text ORDER BY place) AS chain
          FROM linked)
    GROUP BY ALL
)
SELECT text,
       (row_number() OVER (PARTITION BY text ORDER BY chain, n))::INTEGER AS pos,
       if(n = 0, array_to_string(words, '-'), words[n]) AS token,
       CASE WHEN n = 0 THEN 'compound' WHEN len(words) > 1 THEN 'part' ELSE 'word' END AS kind
FROM (SELECT *, unnest(generate_series(if(len(words) > 1, 0, 1), len(words))) AS n FROM chains)
