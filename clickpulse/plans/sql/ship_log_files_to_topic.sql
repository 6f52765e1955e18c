SELECT file_name, line_no, 'shop-access' AS topic, NULL::BLOB AS msg_key, encode(line) AS value
FROM log_file_lines
