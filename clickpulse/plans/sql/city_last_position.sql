-- with: city_positions
SELECT * FROM city_positions
