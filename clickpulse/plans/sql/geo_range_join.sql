-- with: range_events
SELECT * FROM range_events
