-- with: ip_ranges_loaded
SELECT a.range_id AS range_id_a, b.range_id AS range_id_b,
       concat_ws('.', greatest(a.ip_from_num, b.ip_from_num) // 16777216,
                      (greatest(a.ip_from_num, b.ip_from_num) // 65536) % 256,
                      (greatest(a.ip_from_num, b.ip_from_num) // 256) % 256,
                      greatest(a.ip_from_num, b.ip_from_num) % 256) AS overlap_from,
       concat_ws('.', least(a.ip_to_num, b.ip_to_num) // 16777216,
                      (least(a.ip_to_num, b.ip_to_num) // 65536) % 256,
                      (least(a.ip_to_num, b.ip_to_num) // 256) % 256,
                      least(a.ip_to_num, b.ip_to_num) % 256) AS overlap_to,
       a.city AS city_a, b.city AS city_b
FROM ip_ranges_loaded a JOIN ip_ranges_loaded b
  ON a.range_id < b.range_id AND a.ip_from_num <= b.ip_to_num AND b.ip_from_num <= a.ip_to_num
