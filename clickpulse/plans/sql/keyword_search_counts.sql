-- with: keyword_counts
SELECT * FROM keyword_counts
