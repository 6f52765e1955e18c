-- with: file_events as metric_events, metric_rows
SELECT * FROM metric_rows
