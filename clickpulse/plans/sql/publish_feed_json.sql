-- with: city_ranked, city_map_rows, amount, sex_counts, keyword_ranked
SELECT 'citysort' AS feed,
       coalesce(to_json(list(struct_pack(value := events::VARCHAR, content := city) ORDER BY rank)), '[]')::VARCHAR AS json
FROM city_ranked WHERE rank <= 5
UNION ALL
SELECT 'cityloca',
       coalesce(to_json(list(struct_pack(lat := lat, lng := lng, value := value, type := type) ORDER BY rank)), '[]')::VARCHAR
FROM city_map_rows
UNION ALL
SELECT 'transactionamount', to_json(list(struct_pack(name := '', value := amount)))::VARCHAR FROM amount
UNION ALL
SELECT 'sexratio',
       to_json(list(struct_pack(x := sex, y := events) ORDER BY CASE WHEN sex = '男' THEN 1 ELSE 2 END))::VARCHAR
FROM sex_counts
UNION ALL
SELECT 'searchhot',
       coalesce(to_json(list(struct_pack(x := keyword, y := searches::VARCHAR) ORDER BY rank)), '[]')::VARCHAR
FROM keyword_ranked WHERE rank <= 7
