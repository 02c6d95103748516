-- Expected result: searches per keyword, and those followed by a click before the next search.
WITH searches AS (
  SELECT row_number() OVER () AS n, session_id, user_id, action_time, search_keyword
  FROM user_visit_action WHERE search_keyword IS NOT NULL
),
ends AS (
  SELECT s.n, min(o.action_time) AS until
  FROM searches s JOIN searches o USING (session_id, user_id)
  WHERE o.action_time > s.action_time GROUP BY s.n
),
followed AS (
  SELECT DISTINCT s.n
  FROM searches s LEFT JOIN ends e ON e.n = s.n
  JOIN user_visit_action c ON c.session_id = s.session_id AND c.user_id = s.user_id
  WHERE c.click_product_id > -1 AND c.action_time > s.action_time AND (e.until IS NULL OR c.action_time < e.until)
)
SELECT search_keyword, count(*) AS searches, count(f.n) AS followed_up, count(f.n) / count(*) AS click_rate
FROM searches s LEFT JOIN followed f ON f.n = s.n
GROUP BY search_keyword
