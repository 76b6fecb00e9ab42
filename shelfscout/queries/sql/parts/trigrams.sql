SELECT text, len(list_distinct(grams)) AS set_size, unnest(grams) AS trigram,
       generate_subscripts(grams, 1) AS place
FROM trigram_lists
