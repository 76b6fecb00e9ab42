SELECT q, id, avg(grade) AS gain
FROM relevance_labels JOIN products ON id = product_id
WHERE grade IS NOT NULL
GROUP BY ALL
