SELECT DISTINCT text AS found_in, token AS word, lexeme
FROM lexed_tokens
WHERE lexeme IS NOT NULL AND regexp_full_match(token, '\pL+')
