-- with: decoded_records
SELECT *, string_split(line, chr(9)) AS f
FROM decoded_records
WHERE status = 'ok'
