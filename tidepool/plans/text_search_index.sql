-- Expected result: per word and file that holds it, its occurrences, the number of files with it and its weight.
WITH lines AS (SELECT DISTINCT file_name, line_no, value FROM text_lines),
tokens AS (
  SELECT file_name, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN [] ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM lines
),
postings AS (SELECT word, file_name, count(*) AS occurrences FROM tokens GROUP BY ALL),
spread AS (SELECT word, count(*) AS files_with_word FROM postings GROUP BY word)
SELECT p.word, p.file_name, p.occurrences, s.files_with_word,
       p.occurrences * ln((SELECT count(DISTINCT file_name) FROM text_lines) / s.files_with_word) AS weight
FROM postings p JOIN spread s ON p.word = s.word
