WITH lines AS (
    SELECT line_no,
           CASE WHEN max(side) <> 2 OR bool_or(token IS NULL) THEN 'bad_syntax'
                WHEN bool_or(lexeme IS NULL) THEN 'stop_word' END AS fault,
           if(fault IS NULL, list(lexeme ORDER BY pos) FILTER (side = 1), NULL) AS source,
           if(fault IS NULL, list(lexeme ORDER BY pos) FILTER (side = 2), NULL) AS target
    FROM rule_sides LEFT JOIN lexed_tokens USING (text)
    GROUP BY line_no
)
SELECT line_no, source, target,
       coalesce(fault,
           if(line_no = max(line_no) OVER (PARTITION BY source), 'active', 'overridden'))
           AS status
FROM lines
