-- with: range_events
SELECT row_number() OVER (ORDER BY c.events DESC, c.city DESC)::INTEGER AS rank, p.lat, p.lng,
       1 AS value, 1 AS type
FROM (SELECT city, count(*) AS events FROM range_events WHERE city IS NOT NULL GROUP BY city) c
JOIN (SELECT city, lng, lat FROM range_events
      WHERE city IS NOT NULL AND lng BETWEEN -180 AND 180 AND lat BETWEEN -85.05112878 AND 85.05112878
      QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts DESC NULLS LAST, lng DESC, lat DESC) = 1) p
  ON c.city = p.city
