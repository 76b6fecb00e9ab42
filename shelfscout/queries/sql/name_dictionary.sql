SELECT * FROM distinct_names
