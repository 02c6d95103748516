-- Expected result: the distinct rows of the action log (all thirteen columns equal, nulls matching).
SELECT DISTINCT * FROM user_visit_action
