-- with catalog = changed_products
SELECT * EXCLUDE (name_length) FROM distinct_names
