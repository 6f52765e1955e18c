-- with: geo_exact_events
SELECT city, count(*)::BIGINT AS events
FROM geo_exact_events WHERE city IS NOT NULL GROUP BY city
