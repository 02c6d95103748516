-- Expected result: per topic partition, each unbroken range of missing offsets with the times around it.
WITH steps AS (
  SELECT topic, "partition", "offset", timestamp AS time_before,
         lead("offset") OVER w AS next_offset, lead(timestamp) OVER w AS time_after
  FROM (SELECT DISTINCT topic, "partition", "offset", timestamp FROM topic_records)
  WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", "offset" + 1 AS first_missing, next_offset - 1 AS last_missing, next_offset - "offset" - 1 AS missing, time_before, time_after
FROM steps WHERE next_offset > "offset" + 1
