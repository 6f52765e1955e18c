-- with: city_counts, city_positions
SELECT c.city, c.events, p.lng, p.lat FROM city_counts c LEFT JOIN city_positions p ON c.city = p.city
