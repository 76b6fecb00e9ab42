SELECT request_id, q, category, max_hits FROM asked
