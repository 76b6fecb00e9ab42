SELECT q, grp, count(DISTINCT clause) FILTER (NOT negated) AS wanted FROM clauses GROUP BY ALL
