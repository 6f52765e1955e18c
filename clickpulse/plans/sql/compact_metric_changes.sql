-- with: interval_changes
SELECT metric, key, arg_max(total, interval_start) AS value, max(interval_start) AS last_interval_start
FROM interval_changes GROUP BY metric, key
