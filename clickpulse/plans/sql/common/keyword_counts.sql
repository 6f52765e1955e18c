-- with: search_events
SELECT keyword, count(*)::BIGINT AS searches FROM search_events GROUP BY keyword
