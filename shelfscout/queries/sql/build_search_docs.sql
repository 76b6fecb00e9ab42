SELECT id, pos, lexeme, weight FROM entries
