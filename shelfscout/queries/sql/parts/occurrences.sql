SELECT q, grp, clause, negated, terms, id, pos - shift AS low, max(pos) AS high
FROM clauses JOIN entries USING (lexeme)
GROUP BY ALL
HAVING count(*) = terms
