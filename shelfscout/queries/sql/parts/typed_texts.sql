SELECT name AS text FROM catalog UNION SELECT prefix FROM suggest_requests
