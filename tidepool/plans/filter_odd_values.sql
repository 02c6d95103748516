-- Expected result: the staff ids with a non-zero remainder on division by 2.
SELECT id FROM staff WHERE id % 2 <> 0
