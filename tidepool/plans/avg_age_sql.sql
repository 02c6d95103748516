-- Expected result: the mean of all record ages, null when none has an age.
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM people_json),
objects AS (
  SELECT * FROM lines
  WHERE (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
),
records AS (
  SELECT file_name, line_no,
         CASE WHEN json_type(value, '$.username') = 'VARCHAR' THEN json_extract_string(value, '$.username') END AS username,
         CASE WHEN json_type(value, '$.age') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(value, '$.age') AS DOUBLE) END AS age,
         CASE WHEN json_type(value, '$.city') = 'VARCHAR' THEN json_extract_string(value, '$.city') END AS city
  FROM objects
)
SELECT avg(age) AS avg_age FROM records
