-- with trigram_texts = folded_labels
WITH RECURSIVE brands AS (
    SELECT brand, count(*) AS bearers FROM products WHERE brand IS NOT NULL GROUP BY ALL
), sets AS (
    SELECT DISTINCT brand, set_size, trigram FROM brands JOIN trigrams ON text = brand
), links AS (
    SELECT a.brand AS member, b.brand AS neighbour
    FROM sets AS a JOIN sets AS b USING (trigram)
    GROUP BY ALL
    HAVING 10 * count(*) >= 7 * (max(a.set_size + b.set_size) - count(*))
), reached AS (
    SELECT brand, brand AS member FROM brands
    UNION
    SELECT brand, neighbour FROM reached JOIN links USING (member)
)
SELECT own.brand, arg_min(member, (-other.bearers, member)) AS canonical, own.bearers AS products,
       count(*) AS spellings
FROM brands AS own JOIN reached USING (brand) JOIN brands AS other ON other.brand = member
GROUP BY ALL
