WITH extents AS (
    SELECT id, field, text, max(pos) AS extent
    FROM field_texts JOIN placed USING (text) GROUP BY ALL
), shifted AS (
    SELECT *, sum(extent) OVER (PARTITION BY id ORDER BY field) - extent AS earlier FROM extents
)
SELECT id, (earlier + pos)::INTEGER AS pos, lexeme, field AS weight, replaced
FROM shifted JOIN placed USING (text)
