-- with: pay_events
SELECT e.topic, e.kafka_partition, e.kafka_offset, e.goods_id, e.kafka_ts,
       CASE WHEN w.write_seq IS NULL THEN NULL
            WHEN regexp_full_match(w.price, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(w.price AS BIGINT), 0)
            ELSE 0 END AS price
FROM pay_events e
LEFT JOIN goods_prices w ON e.goods_id = w.goods_id AND w.written_at <= e.kafka_ts
QUALIFY row_number() OVER (PARTITION BY e.topic, e.kafka_partition, e.kafka_offset
                           ORDER BY w.write_seq DESC NULLS LAST) = 1
