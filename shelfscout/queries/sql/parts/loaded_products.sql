SELECT row_number() OVER (ORDER BY record_no) AS id, * EXCLUDE (record_no, body, fault, reason)
FROM checked_records
WHERE reason IS NULL
