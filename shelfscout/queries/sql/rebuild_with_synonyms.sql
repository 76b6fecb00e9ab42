-- with placed = placed_with_synonyms
SELECT * FROM postings
