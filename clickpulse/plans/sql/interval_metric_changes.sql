-- with: interval_changes
SELECT * FROM interval_changes
