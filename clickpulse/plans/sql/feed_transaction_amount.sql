-- with: amount
SELECT '' AS name, amount AS value FROM amount
