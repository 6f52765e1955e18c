-- with: pay_at_arrival
SELECT * FROM pay_at_arrival
