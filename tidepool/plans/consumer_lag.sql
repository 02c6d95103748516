-- Expected result: per group and partition of the topics it reads, its position, the log end and the records at or after the position.
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM topic_records GROUP BY topic, "partition"),
pairs AS (SELECT DISTINCT group_id, topic FROM consumer_offsets),
positions AS (SELECT group_id, topic, "partition", max(until_offset) AS position FROM consumer_offsets GROUP BY ALL),
listed AS (
  SELECT p.group_id, p.topic, e."partition", s.position, e.log_end
  FROM pairs p JOIN ends e ON p.topic = e.topic
  LEFT JOIN positions s ON s.group_id = p.group_id AND s.topic = p.topic AND s."partition" = e."partition"
)
SELECT l.group_id, l.topic, l."partition", l.position, l.log_end,
       (SELECT count(*) FROM topic_records r
        WHERE r.topic = l.topic AND r."partition" = l."partition" AND r."offset" >= coalesce(l.position, 0)) AS pending
FROM listed l
