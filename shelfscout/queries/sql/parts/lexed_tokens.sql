SELECT text, pos, token, kind,
       CASE WHEN token IN (SELECT word FROM stop_words) THEN NULL
            WHEN regexp_matches(token, '\pN') THEN token
            ELSE stem END AS lexeme
FROM tokens JOIN stems USING (token)
