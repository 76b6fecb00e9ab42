WITH steps AS (
    SELECT *, request_id IN (SELECT request_id FROM request_matches) AS succeeds
    FROM asked
    WHERE session_id IS NOT NULL
), rescues AS (
    SELECT session_id, tidied AS failed_text, lead(tidied) OVER visit AS next_text
    FROM steps
    WINDOW visit AS (PARTITION BY session_id ORDER BY requested_at, request_id)
    QUALIFY NOT succeeds AND lead(succeeds) OVER visit AND failed_text <> next_text
        AND epoch_us(lead(requested_at) OVER visit) - epoch_us(requested_at) <= 300e6
)
SELECT failed_text, next_text, count(*) AS times, count(DISTINCT session_id) AS sessions
FROM rescues
GROUP BY ALL
