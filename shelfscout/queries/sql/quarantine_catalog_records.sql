SELECT record_no, sku, reason, body FROM checked_records WHERE reason IS NOT NULL
