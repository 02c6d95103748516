-- Expected result: per (session, user), the pages in order of action time then page id, and their number.
SELECT session_id, user_id, list(page_id ORDER BY action_time, page_id) AS pages, count(*) AS action_count
FROM user_visit_action
GROUP BY session_id, user_id
