-- with: event_ip_numbers, ip_ranges_loaded
SELECT e.topic, e.kafka_partition, e.kafka_offset, e.ip, e.ts,
       r.range_id, r.city, r.lng, r.lat
FROM event_ip_numbers e
LEFT JOIN ip_ranges_loaded r ON e.ip_num BETWEEN r.ip_from_num AND r.ip_to_num
QUALIFY row_number() OVER (PARTITION BY e.topic, e.kafka_partition, e.kafka_offset
                           ORDER BY r.ip_to_num - r.ip_from_num, r.range_id) = 1
