SELECT id, category, name, price_cents, in_stock FROM products
