SELECT token, lexeme, lexeme IS NULL AS is_stop, count(*) AS occurrences
FROM field_texts JOIN lexed_tokens USING (text)
GROUP BY ALL
