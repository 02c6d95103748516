-- Expected result: each different action once, with its UTC day and its lists as arrays; rows with an unreadable list are left out.
WITH log AS (SELECT DISTINCT * FROM user_visit_action),
typed AS (
  SELECT *, list_transform(string_split(order_category_ids, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '[0-9]+') THEN try_cast(trim(x) AS BIGINT) END) AS l1,
         list_transform(string_split(order_product_ids, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '[0-9]+') THEN try_cast(trim(x) AS BIGINT) END) AS l2,
         list_transform(string_split(pay_category_ids, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '[0-9]+') THEN try_cast(trim(x) AS BIGINT) END) AS l3,
         list_transform(string_split(pay_product_ids, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '[0-9]+') THEN try_cast(trim(x) AS BIGINT) END) AS l4
  FROM log
)
SELECT strftime(action_time, '%Y-%m-%d') AS day, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       l1 AS order_category_ids, l2 AS order_product_ids, l3 AS pay_category_ids, l4 AS pay_product_ids, city_id
FROM typed
WHERE coalesce(len(l1) = list_count(l1), true) AND coalesce(len(l2) = list_count(l2), true)
  AND coalesce(len(l3) = list_count(l3), true) AND coalesce(len(l4) = list_count(l4), true)
