SELECT * EXCLUDE (record_no, body, fault, reason), record_no, count(*) OVER same_sku AS versions
FROM checked_records
WHERE fault IS NULL
WINDOW same_sku AS (PARTITION BY sku)
QUALIFY record_no = max(record_no) OVER same_sku
