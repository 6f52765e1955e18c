-- with: decoded_records
SELECT topic, kafka_partition, kafka_offset, reason, value
FROM (
  SELECT *, CASE WHEN status <> 'ok' THEN status
                 WHEN len(string_split(line, chr(9))) < 4 THEN 'too_few_fields'
                 WHEN length(string_split(line, chr(9))[4]) < 4 THEN 'short_url' END AS reason
  FROM decoded_records)
WHERE reason IS NOT NULL
