SELECT * EXCLUDE (body) FROM parsed_records
