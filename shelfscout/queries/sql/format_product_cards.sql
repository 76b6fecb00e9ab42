SELECT id,
       printf('€%d.%02d', price_cents // 100, price_cents % 100) AS price_label,
       name || if(in_stock, '', ' · out of stock') AS title,
       concat(brand, ' · ', category, ' › ', subcategory, ' · ', unit) AS breadcrumb
FROM products
