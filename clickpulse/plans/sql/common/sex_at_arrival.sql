-- with: accepted_events
SELECT e.topic, e.kafka_partition, e.kafka_offset, e.user_id, e.kafka_ts,
       CASE WHEN w.sex = '男' THEN '男' WHEN w.sex IS NOT NULL THEN '女' END AS sex
FROM accepted_events e
LEFT JOIN user_profiles w ON e.user_id = w.user_id AND w.written_at <= e.kafka_ts
QUALIFY row_number() OVER (PARTITION BY e.topic, e.kafka_partition, e.kafka_offset
                           ORDER BY w.write_seq DESC NULLS LAST) = 1
