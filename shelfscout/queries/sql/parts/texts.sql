-- Every text that is analysed.
SELECT text FROM field_texts
UNION SELECT unnest(tags) FROM catalog
UNION SELECT q FROM asked
UNION SELECT text FROM query_items
UNION SELECT text FROM rule_sides
