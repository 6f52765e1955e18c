-- with: accepted_events as metric_events, geo_table, pay_at_arrival, sex_at_arrival
SELECT 'city' AS metric, c.city AS key, c.events AS value, p.lng, p.lat
FROM (SELECT g.city, count(*)::BIGINT AS events
      FROM metric_events e JOIN geo_table g ON e.ip = g.ip GROUP BY g.city) c
LEFT JOIN (SELECT g.city, g.lng, g.lat
           FROM metric_events e JOIN geo_table g ON e.ip = g.ip WHERE g.valid
           QUALIFY row_number() OVER (PARTITION BY g.city
                                      ORDER BY e.ts DESC NULLS LAST, g.lng DESC, g.lat DESC) = 1) p
       ON c.city = p.city
UNION ALL
SELECT 'amount', '', coalesce(sum(price), 0)::BIGINT, NULL::DOUBLE, NULL::DOUBLE FROM pay_at_arrival
UNION ALL
SELECT 'sex', s.sex, coalesce(c.events, 0)::BIGINT, NULL::DOUBLE, NULL::DOUBLE
FROM (VALUES ('男'), ('女')) s(sex)
LEFT JOIN (SELECT sex, count(*) AS events FROM sex_at_arrival WHERE sex IS NOT NULL GROUP BY sex) c
       ON s.sex = c.sex
UNION ALL
SELECT 'keyword', split_part(url, '=', -1), count(*)::BIGINT, NULL::DOUBLE, NULL::DOUBLE
FROM metric_events WHERE starts_with(url, '/sea') GROUP BY split_part(url, '=', -1)
