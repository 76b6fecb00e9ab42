-- The English Porter2 algorithm, one step per table.
WITH marked AS (
    SELECT DISTINCT token, regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g') AS w FROM tokens
), regions AS (
    SELECT *,
           length(regexp_extract(w, '^(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)')) AS r1,
           r1 + length(regexp_extract(w[r1 + 1:], '^(.*?[aeiouy][^aeiouy]|.*)')) AS r2,
           '([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$' AS short_syllable
    FROM marked
), step_1a AS (
    SELECT * REPLACE (
        CASE WHEN regexp_matches(w, '(sses|..ie[ds])$') THEN left(w, -2)
             WHEN regexp_matches(w, '(ie[ds]|[aeiouy].*[^us]s)$') THEN left(w, -1)
             ELSE w END AS w)
    FROM regions
), step_1b AS (
    SELECT * EXCLUDE (base) REPLACE (
        CASE WHEN regexp_matches(w, 'eed(ly)?$') THEN if(length(base) > r1, base || 'e', w)
             WHEN base = w OR NOT regexp_matches(base, '[aeiouy]') THEN w
             WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
             WHEN regexp_matches(base, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN left(base, -1)
             WHEN length(base) = r1 AND regexp_matches(base, short_syllable) THEN base || 'e'
             ELSE base END AS w)
    FROM (SELECT *, w AS singular, regexp_replace(w, '(ed|ing)(ly)?$', '') AS base FROM step_1a)
), step_1c AS (
    SELECT * REPLACE (regexp_replace(w, '(.[^aeiouy])[yY]$', '\1i') AS w) FROM step_1b
), endings AS (
    SELECT step, unnest(string_split(suffixes, ' ')) AS ending, becomes, preceded
    FROM (VALUES
        (2, 'tional', 'tion', ''), (2, 'enci', 'ence', ''), (2, 'anci', 'ance', ''),
        (2, 'abli', 'able', ''), (2, 'entli', 'ent', ''), (2, 'izer ization', 'ize', ''),
        (2, 'ational ation ator', 'ate', ''), (2, 'alism aliti alli', 'al', ''),
        (2, 'fulness fulli', 'ful', ''), (2, 'ousli ousness', 'ous', ''),
        (2, 'iveness iviti', 'ive', ''), (2, 'biliti bli', 'ble', ''), (2, 'ogi', 'og', 'l'),
        (2, 'lessli', 'less', ''), (2, 'li', '', '[cdeghkmnrt]'),
        (3, 'tional', 'tion', ''), (3, 'ational', 'ate', ''), (3, 'alize', 'al', ''),
        (3, 'icate iciti ical', 'ic', ''), (3, 'ful ness ative', '', ''),
        (4, 'al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize', '', ''),
        (4, 'ion', '', '[st]')
    ) AS listed (step, suffixes, becomes, preceded)
), step_2 AS (
    SELECT s.* REPLACE (
        if(length(w) - length(ending) >= r1 AND regexp_matches(w, preceded || ending || '$'),
           left(w, -length(ending)) || becomes, w) AS w)
    FROM step_1c AS s LEFT JOIN endings ON step = 2 AND ends_with(w, ending)
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY length(ending) DESC) = 1
), step_3 AS (
    SELECT s.* REPLACE (
        if(length(w) - length(ending) >= if(ending = 'ative', r2, r1),
           left(w, -length(ending)) || becomes, w) AS w)
    FROM step_2 AS s LEFT JOIN endings ON step = 3 AND ends_with(w, ending)
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY length(ending) DESC) = 1
), step_4 AS (
    SELECT s.* REPLACE (
        if(length(w) - length(ending) >= r2 AND regexp_matches(w, preceded || ending || '$'),
           left(w, -length(ending)), w) AS w)
    FROM step_3 AS s LEFT JOIN endings ON step = 4 AND ends_with(w, ending)
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY length(ending) DESC) = 1
)
SELECT token, coalesce(
    MAP {
        'skis': 'ski', 'skies': 'sky', 'dying': 'die', 'lying': 'lie', 'tying': 'tie',
        'idly': 'idl', 'gently': 'gentl', 'ugly': 'ugli', 'early': 'earli', 'only': 'onli',
        'singly': 'singl'
    }[token],
    CASE WHEN length(token) < 3
              OR token IN ('sky', 'news', 'howe', 'atlas', 'cosmos', 'bias', 'andes') THEN token
         WHEN singular IN ('inning', 'outing', 'canning', 'herring', 'earring', 'proceed',
                           'exceed', 'succeed') THEN singular
         WHEN regexp_matches(w, '(e|ll)$') AND length(w) > r2
              OR w LIKE '%e' AND length(w) > r1 AND NOT regexp_matches(left(w, -1), short_syllable)
              THEN replace(left(w, -1), 'Y', 'y')
         ELSE replace(w, 'Y', 'y') END) AS stem
FROM step_4
