-- The texts that are cut into trigrams, each with the form of it that counts.
SELECT name AS text, name AS form FROM catalog UNION SELECT q, q FROM asked
