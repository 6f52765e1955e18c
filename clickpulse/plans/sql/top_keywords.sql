-- with: keyword_ranked
SELECT * FROM keyword_ranked WHERE rank <= 7
