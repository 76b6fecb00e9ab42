SELECT id,
       unnest(['A', 'B', 'C', 'D']) AS field,
       unnest([name, brand, concat(category, ' ', subcategory), description]) AS text
FROM catalog
