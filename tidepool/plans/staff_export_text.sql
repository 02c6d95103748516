-- Expected result: every staff row as comma-joined text, nulls as 'null'.
SELECT concat_ws(',', coalesce(CAST(id AS VARCHAR), 'null'), coalesce(name, 'null'), coalesce(sex, 'null')) AS line FROM staff
