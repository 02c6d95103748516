-- Expected result: every distinct row key of the member store, as text.
SELECT DISTINCT decode(row_key) AS row_key FROM member_cells
