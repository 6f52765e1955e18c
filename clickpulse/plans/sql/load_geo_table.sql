-- with: geo_table
SELECT * FROM geo_table
