-- with: geo_decoded
SELECT * FROM geo_decoded WHERE http_status = 200 AND parsed AND city IS NOT NULL
