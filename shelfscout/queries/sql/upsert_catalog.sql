WITH unchanged AS (
    SELECT * EXCLUDE (id) FROM products INTERSECT SELECT * EXCLUDE (id) FROM loaded_products
)
SELECT *, 'kept' AS action FROM products ANTI JOIN loaded_products USING (sku)
UNION ALL
SELECT sent.* REPLACE (known.id AS id),
       if(sent.sku IN (SELECT sku FROM unchanged), 'unchanged', 'updated')
FROM loaded_products AS sent JOIN products AS known ON known.sku = sent.sku
UNION ALL
SELECT * REPLACE (
           (SELECT coalesce(max(id), 0) FROM products) + row_number() OVER (ORDER BY id) AS id),
       'inserted'
FROM loaded_products ANTI JOIN products USING (sku)
