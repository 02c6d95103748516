-- Expected result: every topic record once, bytes unchanged.
SELECT topic, "partition", "offset", key, value, "timestamp" FROM topic_records
