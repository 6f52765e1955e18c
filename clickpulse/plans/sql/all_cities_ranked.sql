-- with: city_ranked
SELECT * FROM city_ranked
