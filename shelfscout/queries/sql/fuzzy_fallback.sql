SELECT request_id, pos, id, name, rank FROM fuzzy_hits
