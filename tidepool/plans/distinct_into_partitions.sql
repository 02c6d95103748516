-- Expected result: each distinct user id of the action log once.
SELECT DISTINCT user_id FROM user_visit_action
