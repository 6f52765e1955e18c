SELECT fetch_id, ip, fetched_at, http_status, parsed,
       CASE WHEN parsed AND json_type(doc, '$.status') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(doc, '$.status') AS INTEGER) END AS status,
       city_raw,
       CASE WHEN strlen(city_raw) < 3 THEN NULL
            WHEN strlen(right(city_raw, 1)) = 3 THEN left(city_raw, length(city_raw) - 1)
            WHEN strlen(right(city_raw, 2)) = 3 THEN left(city_raw, length(city_raw) - 2)
            WHEN strlen(right(city_raw, 3)) = 3 THEN left(city_raw, length(city_raw) - 3)
       END AS city,
       CASE WHEN parsed AND json_type(doc, '$.content.address_detail.province') = 'VARCHAR'
            THEN json_extract_string(doc, '$.content.address_detail.province') END AS province,
       CASE WHEN parsed AND json_type(doc, '$.content.address_detail.city_code') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(doc, '$.content.address_detail.city_code') AS INTEGER) END AS city_code,
       CASE WHEN x_type = 'VARCHAR' AND regexp_full_match(x_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(x_text AS DOUBLE)
            WHEN x_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(x_text AS DOUBLE) END AS lng,
       CASE WHEN y_type = 'VARCHAR' AND regexp_full_match(y_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(y_text AS DOUBLE)
            WHEN y_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(y_text AS DOUBLE) END AS lat
FROM (
  SELECT *,
         CASE WHEN parsed AND json_type(doc, '$.content.address_detail.city') = 'VARCHAR'
              THEN json_extract_string(doc, '$.content.address_detail.city') END AS city_raw,
         CASE WHEN parsed THEN json_type(doc, '$.content.point.x') END AS x_type,
         CASE WHEN parsed THEN json_extract_string(doc, '$.content.point.x') END AS x_text,
         CASE WHEN parsed THEN json_type(doc, '$.content.point.y') END AS y_type,
         CASE WHEN parsed THEN json_extract_string(doc, '$.content.point.y') END AS y_text
  FROM (
    SELECT * REPLACE (CASE WHEN parsed THEN doc END AS doc)
    FROM (SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS parsed
          FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM geo_responses))))
