-- with: distinct_records, accepted_events, geo_exact_events, sexed_events, priced_pay, search_events
SELECT 'city' AS metric, r.n::BIGINT AS records,
       (SELECT count(*) FROM geo_exact_events WHERE city IS NOT NULL)::BIGINT AS counted,
       (SELECT count(*) FROM geo_exact_events WHERE city IS NULL)::BIGINT AS missed,
       (r.n - (SELECT count(*) FROM accepted_events))::BIGINT AS rejected
FROM (SELECT count(*) AS n FROM distinct_records) r
UNION ALL
SELECT 'sex', r.n,
       (SELECT count(*) FROM sexed_events WHERE sex IS NOT NULL),
       (SELECT count(*) FROM sexed_events WHERE sex IS NULL),
       r.n - (SELECT count(*) FROM accepted_events)
FROM (SELECT count(*) AS n FROM distinct_records) r
UNION ALL
SELECT 'amount', count(*), count(price), count(*) - count(price), 0 FROM priced_pay
UNION ALL
SELECT 'keyword', count(*), count(*), 0, 0 FROM search_events
