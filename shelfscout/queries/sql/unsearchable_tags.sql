SELECT tag,
       count(*) AS tagged,
       count(*) FILTER (list_has_all(held, wanted)) AS findable,
       tagged - findable AS hidden
FROM (SELECT id, unnest(list_distinct(tags)) AS tag FROM products)
LEFT JOIN (SELECT text AS tag, list(lexeme) AS wanted FROM placed GROUP BY ALL) USING (tag)
LEFT JOIN (SELECT id, list(lexeme) AS held FROM entries GROUP BY ALL) USING (id)
GROUP BY tag
