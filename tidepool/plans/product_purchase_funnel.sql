-- Expected result: per clicked product, users who click it, who of them order it later, and who of these pay for it later still.
WITH listed AS (
  SELECT user_id, action_time, 'order' AS kind, unnest(string_split(order_product_ids, ',')) AS part FROM user_visit_action
  UNION ALL SELECT user_id, action_time, 'pay', unnest(string_split(pay_product_ids, ',')) FROM user_visit_action
),
events AS (
  SELECT user_id, action_time, kind, try_cast(trim(part) AS BIGINT) AS product_id FROM listed WHERE regexp_full_match(trim(part), '[0-9]+')
),
clicked AS (
  SELECT click_product_id AS product_id, user_id, min(action_time) AS at FROM user_visit_action WHERE click_product_id > -1 GROUP BY ALL
),
ordered AS (
  SELECT c.product_id, c.user_id, min(e.action_time) AS at
  FROM clicked c JOIN events e ON e.kind = 'order' AND e.product_id = c.product_id AND e.user_id = c.user_id AND e.action_time > c.at GROUP BY ALL
),
paid AS (
  SELECT DISTINCT o.product_id, o.user_id
  FROM ordered o JOIN events e ON e.kind = 'pay' AND e.product_id = o.product_id AND e.user_id = o.user_id AND e.action_time > o.at
)
SELECT c.product_id, count(*) AS clicked_users, count(o.user_id) AS ordered_users, count(p.user_id) AS paid_users,
       count(o.user_id) / count(*) AS order_rate, count(p.user_id) / nullif(count(o.user_id), 0) AS pay_rate
FROM clicked c LEFT JOIN ordered o ON o.product_id = c.product_id AND o.user_id = c.user_id
LEFT JOIN paid p ON p.product_id = c.product_id AND p.user_id = c.user_id
GROUP BY c.product_id
