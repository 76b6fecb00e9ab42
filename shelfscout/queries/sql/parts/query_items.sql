SELECT q, item, text, lower(strip_accents(text)) IN ('or', 'ør') AS is_or
FROM (SELECT DISTINCT q, regexp_replace(q, '[\x{300}-\x{36f}]', '', 'g') AS unmarked FROM asked),
     unnest(regexp_extract_all(unmarked, '-?"[^"]*"?|[^\s\v\x85\pZ"]+'))
         WITH ORDINALITY AS found (text, item)
