-- with: decoded_records
SELECT 'topic' AS source, topic || '/' || kafka_partition || '/' || kafka_offset AS origin, line
FROM decoded_records WHERE status = 'ok'
UNION ALL
SELECT 'file', file_name || ':' || line_no, line FROM log_file_lines
