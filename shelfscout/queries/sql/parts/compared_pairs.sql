-- The pairs of text and name that share enough trigrams to reach a similarity of 2/5.
SELECT typed.text AS q, named.text AS name
FROM trigrams AS typed JOIN trigrams AS named USING (trigram)
WHERE typed.text IN (SELECT q FROM asked) AND named.text IN (SELECT name FROM catalog)
GROUP BY ALL
HAVING 5 * count(DISTINCT trigram) >= 2 * max(typed.set_size)
