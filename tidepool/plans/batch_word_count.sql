-- Expected result: occurrences of each space-separated word over all lines of all files.
SELECT word, count(*) AS count
FROM (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM (SELECT DISTINCT ON (file_name, line_no) value FROM text_lines))
GROUP BY word
