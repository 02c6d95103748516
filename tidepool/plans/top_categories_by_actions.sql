-- Expected result: the 10 leading categories by clicks, then orders, then payments, ties included.
WITH events AS (
  SELECT click_category_id AS category_id, 'click' AS kind FROM user_visit_action WHERE click_category_id > -1
  UNION ALL
  SELECT TRY_CAST(x AS BIGINT), 'order' FROM (SELECT unnest(string_split(order_category_ids, ',')) AS x FROM user_visit_action WHERE order_category_ids IS NOT NULL)
  UNION ALL
  SELECT TRY_CAST(x AS BIGINT), 'pay' FROM (SELECT unnest(string_split(pay_category_ids, ',')) AS x FROM user_visit_action WHERE pay_category_ids IS NOT NULL)
),
counts AS (
  SELECT category_id,
         count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM events WHERE category_id IS NOT NULL GROUP BY category_id
)
SELECT category_id, click_count, order_count, pay_count, rank FROM (
  SELECT *, CAST(rank() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC) AS INTEGER) AS rank FROM counts
) WHERE rank <= 10
