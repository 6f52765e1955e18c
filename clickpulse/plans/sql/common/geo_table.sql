-- with: geo_usable
SELECT ip, city, lng, lat,
       coalesce(lng IS NOT NULL AND lat IS NOT NULL AND lng BETWEEN -180 AND 180
                AND lat BETWEEN -85.05112878 AND 85.05112878, false) AS valid,
       fetch_id
FROM geo_usable
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY fetched_at DESC, fetch_id DESC) = 1
