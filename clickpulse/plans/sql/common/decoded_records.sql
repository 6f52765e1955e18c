-- with: distinct_records
SELECT topic, kafka_partition, kafka_offset, kafka_ts, value,
       CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS line,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN try(decode(value)) IS NULL THEN 'bad_utf8'
            ELSE 'ok' END AS status
FROM distinct_records
