-- with: accepted_events, geo_table, user_table, price_table
SELECT e.topic, e.kafka_partition, e.kafka_offset, 'city' AS metric, g.city AS key, 1::BIGINT AS delta, e.ts,
       CASE WHEN g.valid THEN g.lng END AS lng, CASE WHEN g.valid THEN g.lat END AS lat
FROM accepted_events e JOIN geo_table g ON e.ip = g.ip
UNION ALL
SELECT e.topic, e.kafka_partition, e.kafka_offset, 'sex', u.sex, 1, e.ts, NULL, NULL
FROM accepted_events e JOIN user_table u ON e.user_id = u.user_id WHERE u.sex IS NOT NULL
UNION ALL
SELECT e.topic, e.kafka_partition, e.kafka_offset, 'amount', '', p.price, e.ts, NULL, NULL
FROM accepted_events e JOIN price_table p ON split_part(e.url, '/', -1) = p.goods_id
WHERE starts_with(e.url, '/pay')
UNION ALL
SELECT topic, kafka_partition, kafka_offset, 'keyword', split_part(url, '=', -1), 1, ts, NULL, NULL
FROM accepted_events WHERE starts_with(url, '/sea')
