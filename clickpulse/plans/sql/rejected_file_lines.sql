-- with: file_rejects
SELECT file_name, line_no, reason, line FROM file_rejects
