-- Expected result: every row of the action log, repeats kept.
SELECT * FROM user_visit_action
