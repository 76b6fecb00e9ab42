SELECT trigram, count(DISTINCT name) AS names, count(DISTINCT id) AS products
FROM trigrams JOIN products ON text = name
GROUP BY ALL
