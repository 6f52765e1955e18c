-- with: sex_counts
SELECT * FROM sex_counts
