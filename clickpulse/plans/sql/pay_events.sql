-- with: pay_events
SELECT * FROM pay_events
