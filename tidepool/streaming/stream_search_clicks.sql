-- Expected result: each search with the clicks of its session that follow within ten minutes; one row without a click if there is none.
WITH searches AS (SELECT user_id, session_id, action_time AS search_time, search_keyword FROM user_visit_action WHERE search_keyword IS NOT NULL),
clicks AS (SELECT user_id, session_id, action_time AS click_time, click_product_id FROM user_visit_action WHERE click_product_id > -1)
SELECT s.user_id, s.session_id, s.search_time, s.search_keyword, c.click_time, c.click_product_id
FROM searches s LEFT JOIN clicks c
  ON c.user_id = s.user_id AND c.session_id = s.session_id AND c.click_time > s.search_time AND c.click_time <= s.search_time + INTERVAL 10 MINUTE
