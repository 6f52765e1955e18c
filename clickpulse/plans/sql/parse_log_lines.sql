-- with: accepted_events
SELECT topic, kafka_partition, kafka_offset, user_id, ip, ts, url, kafka_ts FROM accepted_events
