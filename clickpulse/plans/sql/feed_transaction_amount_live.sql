-- with: pay_at_arrival
SELECT '' AS name, coalesce(sum(price), 0)::BIGINT AS value FROM pay_at_arrival
