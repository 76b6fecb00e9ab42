WITH cells AS (
    SELECT column_name, content, count(*) AS n
    FROM (SELECT COLUMNS(* EXCLUDE (id, tags))::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       sum(n)::BIGINT AS row_count,
       coalesce(max(n) FILTER (content IS NULL), 0) AS null_count,
       count(content) AS distinct_count,
       arg_min(content, (-n, content)) AS top_value,
       coalesce(max(n) FILTER (content IS NOT NULL), 0) AS top_count,
       sum(n * length(content)) / (row_count - null_count) AS mean_length
FROM cells
GROUP BY column_name
