-- with: accepted_events as metric_events, metric_rows, pay_at_interval_end, sex_at_interval_end
SELECT * FROM metric_rows WHERE metric IN ('city', 'keyword')
UNION ALL
SELECT 'amount', '', coalesce(sum(price), 0)::BIGINT, NULL::DOUBLE, NULL::DOUBLE FROM pay_at_interval_end
UNION ALL
SELECT 'sex', s.sex, count(e.sex)::BIGINT, NULL::DOUBLE, NULL::DOUBLE
FROM (VALUES ('男'), ('女')) s(sex) LEFT JOIN sex_at_interval_end e ON s.sex = e.sex
GROUP BY s.sex
