SELECT request_id, p.category, count(*) AS matches, count(*) FILTER (in_stock) AS in_stock_matches
FROM asked JOIN matched USING (q) JOIN products AS p USING (id)
GROUP BY ALL
