-- The requests that are answered.
SELECT * FROM logged_requests WHERE tidied <> ''
