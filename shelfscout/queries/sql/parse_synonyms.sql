SELECT * FROM parsed_rules
