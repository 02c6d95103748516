-- Expected result: member updates written as UTF-8 'address' cells (version = update time in ms) and merged into the store, newest version winning.
WITH updates AS (
  SELECT encode(rowkey) AS row_key, 'address' AS family, 'age' AS qualifier, encode(age) AS value, epoch_us(update_time) // 1000 AS version
  FROM member_updates WHERE age IS NOT NULL
  UNION ALL
  SELECT encode(rowkey), 'address', 'city', encode(city), epoch_us(update_time) // 1000
  FROM member_updates WHERE city IS NOT NULL
),
cells AS (SELECT row_key, family, qualifier, value, version FROM member_cells UNION ALL SELECT * FROM updates)
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS pos
  FROM cells
) WHERE pos = 1
