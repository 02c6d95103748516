-- Expected result: per group, topic and partition, the largest committed offset, the last commit time and the number of commit rows.
SELECT group_id, topic, "partition", max(until_offset) AS position, max(commit_time) AS last_commit_time, count(*) AS commits
FROM consumer_offsets GROUP BY group_id, topic, "partition"
