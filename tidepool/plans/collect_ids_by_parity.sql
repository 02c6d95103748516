-- Expected result: all staff ids per signed remainder on division by 2, ascending, repeats kept.
SELECT id % 2 AS parity, list(id ORDER BY id) AS ids FROM staff GROUP BY id % 2
