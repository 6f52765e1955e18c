-- with: live_metric_rows
SELECT * FROM live_metric_rows
