-- with: city_counts, city_positions
SELECT row_number() OVER (ORDER BY c.events DESC, c.city DESC)::INTEGER AS rank,
       p.lat, p.lng, 1 AS value, 1 AS type
FROM city_counts c JOIN city_positions p ON c.city = p.city
