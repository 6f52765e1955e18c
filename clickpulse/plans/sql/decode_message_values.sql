-- with: decoded_records
SELECT topic, kafka_partition, kafka_offset, line, status FROM decoded_records
