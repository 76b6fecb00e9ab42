-- The lexemes of each text.
SELECT text, pos, lexeme, false AS replaced FROM lexed_tokens WHERE lexeme IS NOT NULL
