-- with: accepted_events, user_table
SELECT e.topic, e.kafka_partition, e.kafka_offset, e.user_id, u.sex
FROM accepted_events e LEFT JOIN user_table u ON e.user_id = u.user_id
