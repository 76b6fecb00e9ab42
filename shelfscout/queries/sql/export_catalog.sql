SELECT * EXCLUDE (id) FROM products
