SELECT user_id, writes, winning_seq, winning_sex, bucket_changed FROM (
  SELECT user_id,
         count(*) OVER w AS writes,
         write_seq AS winning_seq, sex AS winning_sex,
         count(DISTINCT CASE WHEN sex = '男' THEN 'm' WHEN sex IS NOT NULL THEN 'f' ELSE 'u' END) OVER w > 1
           AS bucket_changed,
         row_number() OVER (PARTITION BY user_id ORDER BY write_seq DESC) AS rn
  FROM user_profiles
  WINDOW w AS (PARTITION BY user_id))
WHERE rn = 1 AND writes >= 2
