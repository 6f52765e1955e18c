SELECT user_id,
       CASE WHEN sex = '男' THEN '男' WHEN sex IS NOT NULL THEN '女' END AS sex,
       sex AS sex_raw, write_seq, written_at
FROM user_profiles
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY write_seq DESC) = 1
