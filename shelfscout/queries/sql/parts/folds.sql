WITH spellings AS (
    SELECT MAP {
        'ß': 'ss', 'ẞ': 'SS', 'æ': 'ae', 'Æ': 'AE', 'œ': 'oe', 'Œ': 'OE', 'ø': 'o', 'Ø': 'O',
        'ł': 'l', 'Ł': 'L', 'đ': 'd', 'Đ': 'D', 'ð': 'd', 'Ð': 'D', 'þ': 'th', 'Þ': 'TH', 'ı': 'i'
    } AS plain
)
SELECT text,
       array_to_string(list_transform(string_split(text, ''), lambda c:
           CASE WHEN unicode(c) < 128 THEN c
                WHEN unicode(c) BETWEEN 768 AND 879 THEN ''
                WHEN regexp_full_match(strip_accents(c), '[A-Za-z]') THEN strip_accents(c)
                ELSE coalesce(plain[c], c) END), '') AS folded
FROM texts, spellings
WHERE text IS NOT NULL
