-- Expected result: every valid click joined to its city and product rows.
WITH clicks AS (
  SELECT a.*, c.area, c.city_name, p.product_name
  FROM user_visit_action a
  JOIN city_info c ON a.city_id = c.city_id
  JOIN product_info p ON p.product_id = a.click_product_id
  WHERE a.click_product_id > -1
)
SELECT action_date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id, area, city_name, product_name
FROM clicks
