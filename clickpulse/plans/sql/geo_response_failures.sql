-- with: geo_decoded
SELECT fetch_id, ip, reason FROM (
  SELECT *, CASE WHEN http_status <> 200 THEN 'http_error'
                 WHEN NOT parsed THEN 'bad_json'
                 WHEN city IS NULL THEN 'no_city'
                 WHEN lng IS NULL OR lat IS NULL OR lng NOT BETWEEN -180 AND 180
                      OR lat NOT BETWEEN -85.05112878 AND 85.05112878 THEN 'bad_point' END AS reason
  FROM geo_decoded)
WHERE reason IS NOT NULL
