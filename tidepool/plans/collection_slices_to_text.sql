-- Expected result: the ascending staff ids cut into 3 contiguous slices of near-equal length.
SELECT CAST(((pos + 1) * 3 + total - 1) // total - 1 AS INTEGER) AS slice, id AS value
FROM (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos, count(*) OVER () AS total FROM staff)
