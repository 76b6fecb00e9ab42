SELECT request_id, pos, id, name, in_stock, rank FROM fulltext_hits
