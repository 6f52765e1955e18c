-- with: price_table
SELECT * FROM price_table
