-- Expected result: word counts per three-second interval of file modification time.
SELECT batch_start, word, count(*) AS count
FROM (SELECT make_timestamp((epoch_us(modified_time) // 3000000) * 3000000) AS batch_start, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word
      FROM (SELECT DISTINCT ON (file_name, line_no) * FROM text_lines))
GROUP BY batch_start, word
