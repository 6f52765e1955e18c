-- with: geo_exact_events
SELECT city, lng, lat, ts
FROM geo_exact_events WHERE valid
QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts DESC NULLS LAST, lng DESC, lat DESC) = 1
