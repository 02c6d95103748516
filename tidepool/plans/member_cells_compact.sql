-- Expected result: the newest version of every cell (largest value among equal versions).
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS pos
  FROM member_cells
) WHERE pos = 1
