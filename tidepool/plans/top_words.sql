-- Expected result: the words of the text lines with rank at most 100 by count, ties included.
SELECT word, count, rank FROM (
  SELECT word, count, CAST(rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank
  FROM (SELECT word, count(*) AS count FROM (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines) GROUP BY word)
) WHERE rank <= 100
