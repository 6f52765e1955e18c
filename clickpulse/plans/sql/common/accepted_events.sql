-- with: split_records
SELECT topic, kafka_partition, kafka_offset,
       f[1] AS user_id, f[2] AS ip,
       CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN timezone('UTC', try_strptime(f[3], '%Y-%m-%d %H:%M:%S')) END AS ts,
       f[4] AS url, kafka_ts
FROM split_records
WHERE len(f) >= 4 AND length(f[4]) >= 4
