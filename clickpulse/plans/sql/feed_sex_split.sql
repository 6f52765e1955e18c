-- with: sex_counts
SELECT CASE WHEN sex = '男' THEN 1 ELSE 2 END AS rank, sex AS x, events AS y FROM sex_counts
