-- with: keyword_ranked
SELECT rank, keyword AS x, searches::VARCHAR AS y FROM keyword_ranked WHERE rank <= 7
