-- with catalog = changed_products
SELECT * FROM postings
