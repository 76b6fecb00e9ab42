SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start,
       count(*) AS requests,
       count(*) FILTER (tidied = '') AS blanks,
       count(*) FILTER (tidied <> '' AND NOT answered) AS misses,
       misses / nullif(requests - blanks, 0) AS miss_rate
FROM (SELECT *, request_id IN (SELECT request_id FROM request_matches) AS answered
      FROM logged_requests)
GROUP BY hour_start
