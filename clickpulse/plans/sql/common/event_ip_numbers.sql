-- with: accepted_events
SELECT *,
       CASE WHEN regexp_full_match(ip, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
             AND list_max(list_transform(string_split(ip, '.'), lambda o: o::INTEGER)) <= 255
            THEN string_split(ip, '.')[1]::BIGINT * 16777216 + string_split(ip, '.')[2]::BIGINT * 65536
               + string_split(ip, '.')[3]::BIGINT * 256 + string_split(ip, '.')[4]::BIGINT END AS ip_num
FROM accepted_events
