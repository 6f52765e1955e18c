-- with: accepted_events
SELECT * FROM accepted_events WHERE kafka_ts < TIMESTAMPTZ '2024-03-08 12:00:00+00'
