-- with: priced_pay
SELECT coalesce(sum(price), 0)::BIGINT AS amount, count(price)::BIGINT AS payments FROM priced_pay
