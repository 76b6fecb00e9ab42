SELECT lexeme,
       count(DISTINCT id) AS products,
       count(*) AS occurrences,
       count(DISTINCT id) FILTER (weight = 'A') AS name_products,
       count(DISTINCT category) AS categories
FROM entries JOIN products USING (id)
GROUP BY ALL
