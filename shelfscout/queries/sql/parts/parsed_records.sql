WITH objects AS (
    SELECT record_no, body, try_cast(body AS JSON) AS j,
           coalesce(json_type(j), '') <> 'OBJECT'
           OR coalesce(json_type(j, '$.in_stock'), 'NULL') NOT IN ('NULL', 'BOOLEAN')
           OR coalesce(json_type(j, '$.tags'), 'NULL') NOT IN ('NULL', 'ARRAY')
           OR (j ->> 'price_cents') IS NOT NULL
              AND (json_type(j, '$.price_cents') NOT IN ('BIGINT', 'UBIGINT')
                   OR try_cast(j ->> 'price_cents' AS INTEGER) IS NULL) AS malformed,
           if(malformed, NULL, j) AS sound
    FROM catalog_records
)
SELECT record_no, body, malformed,
       unnest(from_json(sound, '{
           "sku": "VARCHAR", "name": "VARCHAR", "brand": "VARCHAR", "category": "VARCHAR",
           "subcategory": "VARCHAR", "description": "VARCHAR", "price_cents": "INTEGER",
           "unit": "VARCHAR", "in_stock": "BOOLEAN", "tags": ["VARCHAR"]}'))
FROM objects
