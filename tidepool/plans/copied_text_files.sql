-- Expected result: files with the same lines under different names.
WITH files AS (
  SELECT file_name, list(struct_pack(n := line_no, v := value) ORDER BY line_no) AS body, count(*) AS lines
  FROM text_lines GROUP BY file_name
)
SELECT file_name, min(file_name) OVER same AS copy_set, count(*) OVER same AS files, lines
FROM files WINDOW same AS (PARTITION BY body)
QUALIFY count(*) OVER same > 1
