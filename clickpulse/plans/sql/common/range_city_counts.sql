-- with: range_events
SELECT city, count(*)::BIGINT AS events FROM range_events WHERE city IS NOT NULL GROUP BY city
