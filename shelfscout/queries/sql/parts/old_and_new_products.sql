SELECT * REPLACE ({product: id, is_new: false} AS id) FROM products
UNION ALL
SELECT * REPLACE ({product: id, is_new: true} AS id) FROM changed_products
