-- with trigram_texts = letter_word_forms
WITH typed AS (
    SELECT word, list_distinct(grams) AS own, count(*) AS requests
    FROM asked JOIN letter_words ON found_in = q JOIN trigram_lists ON text = word
    WHERE lexeme NOT IN (SELECT lexeme FROM entries)
    GROUP BY ALL
), named AS (
    SELECT word AS correction, grams, count(*) AS bearers
    FROM products JOIN letter_words ON found_in = name JOIN trigram_lists ON text = word
    GROUP BY ALL
), closest AS (
    SELECT DISTINCT ON (word) word, correction,
           len(list_intersect(own, grams)) / len(list_distinct(own || grams)) AS similarity
    FROM typed, named
    WHERE similarity >= 0.4
    ORDER BY word, similarity DESC, bearers DESC, correction
)
SELECT word, requests, correction, similarity FROM typed LEFT JOIN closest USING (word)
