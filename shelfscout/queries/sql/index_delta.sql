-- with catalog = old_and_new_products
WITH sides AS (SELECT lexeme, id.product AS id, id.is_new, positions, weights FROM postings)
SELECT lexeme, id,
       CASE WHEN was.weights IS NULL THEN 'added'
            WHEN now.weights IS NULL THEN 'removed'
            ELSE 'altered' END AS action,
       now.positions, now.weights
FROM (SELECT * FROM sides WHERE NOT is_new) AS was
FULL JOIN (SELECT * FROM sides WHERE is_new) AS now USING (lexeme, id)
WHERE was.positions IS DISTINCT FROM now.positions OR was.weights IS DISTINCT FROM now.weights
