-- Expected result: every staff id with twice its value.
SELECT id, id * 2 AS doubled FROM staff
