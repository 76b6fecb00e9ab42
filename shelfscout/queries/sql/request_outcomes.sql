SELECT request_id, outcome, total, least(total, max_hits)::INTEGER AS returned FROM outcomes
