-- with: geo_exact_events
SELECT * FROM geo_exact_events
