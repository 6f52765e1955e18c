-- with: city_counts
SELECT * FROM city_counts
