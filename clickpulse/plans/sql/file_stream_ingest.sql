-- with: file_events
SELECT file_name, line_no, host, user_id, ip, ts, url FROM file_events
