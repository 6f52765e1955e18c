SELECT topic, kafka_partition, kafka_offset,
       any_value(msg_key) AS msg_key, any_value(value) AS value, any_value(kafka_ts) AS kafka_ts
FROM log_messages
GROUP BY topic, kafka_partition, kafka_offset
