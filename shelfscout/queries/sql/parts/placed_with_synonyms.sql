WITH RECURSIVE rule_terms AS (
    SELECT source, target, lexeme, n
    FROM parsed_rules, unnest(source) WITH ORDINALITY AS terms (lexeme, n)
    WHERE status = 'active'
), fits AS (
    SELECT text, pos - n + 1 AS low, low + len(source) AS high, source, target
    FROM lexed_tokens JOIN rule_terms USING (lexeme)
    WHERE kind = 'word'
    GROUP BY ALL
    HAVING count(*) = len(source)
), taken (text, fit) AS (
    SELECT text, arg_min({low: low, high: high, target: target}, (low, -high))
    FROM fits
    GROUP BY text
    UNION ALL
    SELECT text, arg_min({low: low, high: high, target: target}, (low, -high))
    FROM taken JOIN fits USING (text)
    WHERE low >= fit.high
    GROUP BY text
), slots AS (
    SELECT text, pos, 0 AS n, lexeme
    FROM lexed_tokens AS t
    ANTI JOIN taken ON t.text = taken.text AND pos >= fit.low AND pos < fit.high
    UNION ALL
    SELECT text, fit.low, n, lexeme FROM taken, unnest(fit.target) WITH ORDINALITY AS t (lexeme, n)
)
SELECT text, (row_number() OVER (PARTITION BY text ORDER BY slots.pos, n))::INTEGER AS pos, lexeme,
       n > 0 AS replaced
FROM slots
QUALIFY lexeme IS NOT NULL
