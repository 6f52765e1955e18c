-- with: sexed_events
SELECT s.sex, coalesce(c.events, 0)::BIGINT AS events
FROM (VALUES ('男'), ('女')) s(sex)
LEFT JOIN (SELECT sex, count(*) AS events FROM sexed_events WHERE sex IS NOT NULL GROUP BY sex) c
       ON s.sex = c.sex
