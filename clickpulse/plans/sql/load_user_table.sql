-- with: user_table
SELECT * FROM user_table
