-- with: accepted_events
SELECT topic, kafka_partition, kafka_offset, user_id,
       split_part(url, '/', -1) AS goods_id, ts, kafka_ts
FROM accepted_events
WHERE starts_with(url, '/pay')
