-- with: pay_events, price_table
SELECT e.topic, e.kafka_partition, e.kafka_offset, e.goods_id, p.price
FROM pay_events e LEFT JOIN price_table p ON e.goods_id = p.goods_id
