-- with: sex_at_arrival
SELECT s.rank, s.x, coalesce(c.n, 0)::BIGINT AS y
FROM (VALUES (1, '男'), (2, '女')) s(rank, x)
LEFT JOIN (SELECT sex, count(*) AS n FROM sex_at_arrival WHERE sex IS NOT NULL GROUP BY sex) c ON s.x = c.sex
