SELECT id, n.folded AS name, b.folded AS brand, d.folded AS description
FROM products AS p
LEFT JOIN folds AS n ON n.text = p.name
LEFT JOIN folds AS b ON b.text = p.brand
LEFT JOIN folds AS d ON d.text = p.description
