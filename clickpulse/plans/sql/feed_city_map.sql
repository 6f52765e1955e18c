-- with: city_map_rows
SELECT * FROM city_map_rows
