SELECT * FROM products WHERE id NOT IN (SELECT product_id FROM valid_changes)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, op)
FROM valid_changes
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND op <> 'delete'
