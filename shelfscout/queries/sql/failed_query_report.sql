SELECT tidied AS query_text,
       count(*) AS requests,
       count(*) FILTER (outcome = 'none') AS unanswered,
       count(DISTINCT session_id) AS sessions,
       min(requested_at) AS first_at,
       max(requested_at) AS last_at
FROM outcomes
WHERE outcome IN ('fuzzy', 'none')
GROUP BY ALL
