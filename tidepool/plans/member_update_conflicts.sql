-- Expected result: cells whose largest version holds several values.
WITH newest AS (SELECT row_key, family, qualifier, max(version) AS version FROM member_cells GROUP BY ALL),
held AS (
  SELECT row_key, family, qualifier, version, value, count(*) AS copies
  FROM member_cells JOIN newest USING (row_key, family, qualifier, version) GROUP BY ALL
)
SELECT row_key, family, qualifier, version, value, copies
FROM held QUALIFY count(*) OVER (PARTITION BY row_key, family, qualifier) > 1
