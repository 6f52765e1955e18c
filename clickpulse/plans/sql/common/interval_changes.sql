-- with: accepted_events, geo_table, price_table, user_table
SELECT interval_start, metric, key, delta,
       sum(delta) OVER (PARTITION BY metric, key ORDER BY interval_start
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total
FROM (
  SELECT interval_start, metric, key, sum(delta)::BIGINT AS delta
  FROM (
    SELECT time_bucket(INTERVAL 30 SECOND, e.kafka_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS interval_start,
           'city' AS metric, g.city AS key, 1 AS delta
    FROM accepted_events e JOIN geo_table g ON e.ip = g.ip
    UNION ALL
    SELECT time_bucket(INTERVAL 30 SECOND, e.kafka_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00'), 'amount', '', p.price
    FROM accepted_events e JOIN price_table p ON split_part(e.url, '/', -1) = p.goods_id
    WHERE starts_with(e.url, '/pay')
    UNION ALL
    SELECT time_bucket(INTERVAL 30 SECOND, e.kafka_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00'), 'sex', u.sex, 1
    FROM accepted_events e JOIN user_table u ON e.user_id = u.user_id WHERE u.sex IS NOT NULL
    UNION ALL
    SELECT time_bucket(INTERVAL 30 SECOND, kafka_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00'), 'keyword',
           split_part(url, '=', -1), 1
    FROM accepted_events WHERE starts_with(url, '/sea'))
  GROUP BY ALL)
