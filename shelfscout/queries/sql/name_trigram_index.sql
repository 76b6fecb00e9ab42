SELECT trigram, text AS name, min(place)::INTEGER AS first_pos, set_size::INTEGER AS trigram_count
FROM trigrams SEMI JOIN products ON text = name
GROUP BY ALL
