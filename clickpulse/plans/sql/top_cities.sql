-- with: city_ranked
SELECT * FROM city_ranked WHERE rank <= 5
