SELECT * EXCLUDE (malformed)
    REPLACE (coalesce(in_stock, true) AS in_stock, coalesce(tags, []) AS tags),
       CASE WHEN malformed THEN 'malformed'
            WHEN sku IS NULL THEN 'missing_sku'
            WHEN name IS NULL THEN 'missing_name'
            WHEN category IS NULL THEN 'missing_category'
            WHEN price_cents IS NULL THEN 'missing_price'
            WHEN price_cents < 0 THEN 'negative_price' END AS fault,
       coalesce(fault,
           if(record_no > min(record_no) OVER (PARTITION BY sku, fault), 'duplicate_sku', NULL))
           AS reason
FROM parsed_records
