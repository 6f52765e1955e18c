-- with: sex_at_arrival
SELECT * FROM sex_at_arrival
