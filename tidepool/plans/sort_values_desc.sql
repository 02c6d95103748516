-- Expected result: positions 1..N of the staff ids in descending order.
SELECT row_number() OVER (ORDER BY id DESC) AS position, id FROM staff
