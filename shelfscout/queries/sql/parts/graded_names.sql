SELECT DISTINCT q, name FROM graded_pairs JOIN products USING (id)
