WITH held AS (
    SELECT DISTINCT lexeme, id, category FROM entries JOIN products USING (id)
), ordered AS (
    SELECT request_id, category, list(lexeme ORDER BY coalesce(spread, 0), lexeme) AS words
    FROM (SELECT DISTINCT request_id, category, lexeme FROM asked JOIN placed ON text = q)
    LEFT JOIN (SELECT lexeme, count(*) AS spread FROM held GROUP BY ALL) USING (lexeme)
    GROUP BY ALL
), attempts AS (
    SELECT request_id, category, drops, len(words) - drops AS terms,
           unnest(words[drops + 1:]) AS lexeme
    FROM (SELECT *, unnest(range(len(words))) AS drops FROM ordered)
), satisfied AS (
    SELECT request_id, drops, terms, id
    FROM attempts JOIN held USING (lexeme)
    WHERE attempts.category IS NULL OR attempts.category = held.category
    GROUP BY ALL
    HAVING count(*) = terms
), first_successes AS (
    SELECT DISTINCT ON (request_id) request_id, drops, count(*) AS found
    FROM satisfied
    GROUP BY ALL
    ORDER BY request_id, drops
)
SELECT request_id,
       list_sort(words[coalesce(drops, len(words)) + 1:]) AS kept,
       words[:coalesce(drops, len(words))] AS dropped,
       coalesce(found, 0) AS matches
FROM ordered LEFT JOIN first_successes USING (request_id)
WHERE drops IS DISTINCT FROM 0
