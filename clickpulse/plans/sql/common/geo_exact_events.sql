-- with: accepted_events, geo_table
SELECT e.topic, e.kafka_partition, e.kafka_offset, e.ip, e.ts, g.city, g.lng, g.lat, g.valid
FROM accepted_events e LEFT JOIN geo_table g ON e.ip = g.ip
