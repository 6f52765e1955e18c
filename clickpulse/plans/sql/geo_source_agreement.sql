-- with: geo_table, ip_ranges_loaded
SELECT ip, answer_city, range_city, coalesce(answer_city = range_city, false) AS agree FROM (
  SELECT g.ip, g.city AS answer_city, r.city AS range_city
  FROM (SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
                        AND list_max(list_transform(string_split(ip, '.'), lambda o: o::INTEGER)) <= 255
                       THEN string_split(ip, '.')[1]::BIGINT * 16777216 + string_split(ip, '.')[2]::BIGINT * 65536
                          + string_split(ip, '.')[3]::BIGINT * 256 + string_split(ip, '.')[4]::BIGINT END AS ip_num
        FROM geo_table) g
  LEFT JOIN ip_ranges_loaded r ON g.ip_num BETWEEN r.ip_from_num AND r.ip_to_num
  QUALIFY row_number() OVER (PARTITION BY g.ip ORDER BY r.ip_to_num - r.ip_from_num, r.range_id) = 1)
