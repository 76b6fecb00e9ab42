SELECT request_id, grp, clause, shift, lexeme, negated FROM asked JOIN clauses USING (q)
