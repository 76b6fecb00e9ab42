SELECT DISTINCT * REPLACE (coalesce(in_stock, true) AS in_stock, coalesce(tags, []) AS tags)
FROM product_changes
WHERE op = 'delete'
   OR op IN ('insert', 'update') AND price_cents >= 0
      AND sku IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL
