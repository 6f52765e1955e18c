-- with: search_events
SELECT * FROM search_events
