SELECT * FROM substring_matches
