SELECT name, lower(folded) AS folded, length(name)::INTEGER AS name_length, count(*) AS products,
       count(*) FILTER (in_stock) AS in_stock_products
FROM catalog JOIN folds ON text = name
GROUP BY ALL
