-- A best run starts and ends where a stretch of shared trigrams does.
WITH pairs AS (
    SELECT q, name, list_distinct(typed.grams) AS wanted, named.grams AS held,
           list_filter(generate_series(1, len(held)), lambda i: held[i] IN wanted) AS shared,
           list_filter(shared, lambda i: i - 1 NOT IN shared) AS lows,
           list_filter(shared, lambda i: i + 1 NOT IN shared) AS highs
    FROM compared_pairs
    JOIN trigram_lists AS typed ON typed.text = q
    JOIN trigram_lists AS named ON named.text = name
), runs AS (
    SELECT q, name, wanted, held[low:high] AS run
    FROM (SELECT *, unnest(highs) AS high FROM (SELECT *, unnest(lows) AS low FROM pairs))
    WHERE low <= high
)
SELECT q, name,
       max(len(list_intersect(wanted, run)) / len(list_distinct(wanted || run))) AS similarity
FROM runs
GROUP BY ALL
