-- with: priced_pay
SELECT * FROM priced_pay
