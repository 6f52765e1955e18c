-- with: distinct_records
SELECT topic, kafka_partition, kafka_offset, value, kafka_ts
FROM distinct_records WHERE topic IN ('shop-access', 'shop-access-2')
