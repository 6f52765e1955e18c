-- with: pay_events
SELECT e.topic, e.kafka_partition, e.kafka_offset, e.goods_id,
       CASE WHEN w.write_seq IS NULL THEN NULL
            WHEN regexp_full_match(w.price, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(w.price AS BIGINT), 0)
            ELSE 0 END AS price
FROM pay_events e
LEFT JOIN (SELECT goods_id, price, written_at, write_seq, 0 AS service FROM goods_prices
           UNION ALL
           SELECT goods_id, price, written_at, write_seq, 1 FROM repricer_writes) w
       ON e.goods_id = w.goods_id
      AND epoch_us(w.written_at) < (epoch_us(e.kafka_ts) // 30000000 + 1) * 30000000
QUALIFY row_number() OVER (PARTITION BY e.topic, e.kafka_partition, e.kafka_offset
                           ORDER BY w.written_at DESC NULLS LAST, w.service DESC, w.write_seq DESC) = 1
