SELECT category, (row_number() OVER (ORDER BY category))::INTEGER AS pos
FROM products
GROUP BY category
