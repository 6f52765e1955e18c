-- with: geo_exact_events, priced_pay, sexed_events
SELECT 'city' AS metric, ip AS lookup_key, count(*)::BIGINT AS events
FROM geo_exact_events WHERE city IS NULL GROUP BY ip
UNION ALL
SELECT 'amount', goods_id, count(*)::BIGINT FROM priced_pay WHERE price IS NULL GROUP BY goods_id
UNION ALL
SELECT 'sex', user_id, count(*)::BIGINT FROM sexed_events WHERE sex IS NULL GROUP BY user_id
