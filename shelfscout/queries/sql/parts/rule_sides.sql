SELECT line_no, side, text
FROM synonym_lines, unnest(string_split(line, ':')) WITH ORDINALITY AS found (text, side)
WHERE regexp_matches(line, '^[\s\v\x85\pZ]*[^\s\v\x85\pZ#]')
