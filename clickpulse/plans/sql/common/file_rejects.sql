SELECT file_name, line_no,
       CASE WHEN len(f) < 4 THEN 'too_few_fields' ELSE 'short_url' END AS reason, line
FROM (SELECT *, string_split(line, chr(9)) AS f FROM log_file_lines)
WHERE len(f) < 4 OR length(f[4]) < 4
