SELECT 1 AS attempt, count(*) AS offered, count(reason) AS faults, faults = 0 AS loaded,
       min(record_no) FILTER (reason IS NOT NULL) AS first_record_no,
       arg_min(reason, record_no) AS first_reason,
       if(loaded, offered, (SELECT count(*) FROM products)) AS stored_rows
FROM checked_records
UNION ALL
SELECT 2, count(*), 0, true, NULL, NULL, count(*) FROM loaded_products
