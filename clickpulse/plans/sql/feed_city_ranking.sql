-- with: city_ranked
SELECT rank, events::VARCHAR AS value, city AS content FROM city_ranked WHERE rank <= 5
