-- with: accepted_events, file_events
SELECT user_id, ip, ts, url FROM accepted_events
UNION ALL
SELECT user_id, ip, ts, url FROM file_events
