-- with: city_counts
SELECT row_number() OVER (ORDER BY events DESC, city DESC)::INTEGER AS rank, city, events
FROM city_counts
