-- with: distinct_records
SELECT topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts FROM distinct_records
