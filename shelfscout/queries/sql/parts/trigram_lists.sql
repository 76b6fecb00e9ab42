SELECT text,
       flatten(list_transform(regexp_extract_all(lower(form), '[\pL\pN]+'), lambda word:
           list_transform(range(length(word) + 1), lambda i: ('  ' || word || ' ')[i + 1:i + 3])
       )) AS grams
FROM trigram_texts
