-- with texts = typed_texts
SELECT request_id, prefix, coalesce(listed, []) AS names
FROM (SELECT DISTINCT * FROM suggest_requests)
LEFT JOIN (SELECT request_id, list(name ORDER BY pos) AS listed FROM suggestions GROUP BY ALL)
    USING (request_id)
WINDOW typing AS (PARTITION BY session_id ORDER BY requested_at, request_id)
QUALIFY session_id IS NULL
     OR (epoch_us(lead(requested_at) OVER typing) - epoch_us(requested_at) < 180000) IS NOT TRUE
