-- with texts = typed_texts
SELECT request_id, pos, name, tier FROM suggestions
