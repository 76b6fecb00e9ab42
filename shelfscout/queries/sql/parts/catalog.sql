-- The products that are searched.
SELECT * FROM products
