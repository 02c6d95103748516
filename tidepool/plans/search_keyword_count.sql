-- Expected result: occurrences of each space-separated word of the non-null search keywords.
SELECT word, count(*) AS count
FROM (SELECT unnest(CASE WHEN search_keyword = '' THEN [''] WHEN rtrim(search_keyword, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(search_keyword, ' '), ' ') END) AS word FROM user_visit_action WHERE search_keyword IS NOT NULL)
GROUP BY word
