-- with: keyword_counts
SELECT row_number() OVER (ORDER BY searches DESC, keyword DESC)::INTEGER AS rank, keyword, searches
FROM keyword_counts
