SELECT range_id, ip_from_num, ip_to_num, city_id, city, province, lng, lat
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(ip_from, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
               AND list_max(list_transform(string_split(ip_from, '.'), lambda o: o::INTEGER)) <= 255
              THEN string_split(ip_from, '.')[1]::BIGINT * 16777216 + string_split(ip_from, '.')[2]::BIGINT * 65536
                 + string_split(ip_from, '.')[3]::BIGINT * 256 + string_split(ip_from, '.')[4]::BIGINT END AS ip_from_num,
         CASE WHEN regexp_full_match(ip_to, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
               AND list_max(list_transform(string_split(ip_to, '.'), lambda o: o::INTEGER)) <= 255
              THEN string_split(ip_to, '.')[1]::BIGINT * 16777216 + string_split(ip_to, '.')[2]::BIGINT * 65536
                 + string_split(ip_to, '.')[3]::BIGINT * 256 + string_split(ip_to, '.')[4]::BIGINT END AS ip_to_num
  FROM ip_ranges)
WHERE ip_from_num IS NOT NULL AND ip_to_num IS NOT NULL AND ip_from_num <= ip_to_num
