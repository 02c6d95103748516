-- Expected result: every line of every file with the file's relative path.
SELECT file_name, value FROM (SELECT DISTINCT ON (file_name, line_no) * FROM text_lines)
