SELECT * FROM fulltext_hits UNION ALL BY NAME SELECT * FROM fuzzy_hits
