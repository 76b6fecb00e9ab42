-- with trigram_texts = folded_labels
SELECT DISTINCT trigram, name, folded FROM trigrams JOIN distinct_names ON text = name
