-- with: amount
SELECT * FROM amount
