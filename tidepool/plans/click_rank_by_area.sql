-- Expected result: every (area, product name) ranked within its area by descending clicks, ties sharing a rank.
WITH clicks AS (
  SELECT a.*, c.area, c.city_name, p.product_name
  FROM user_visit_action a
  JOIN city_info c ON a.city_id = c.city_id
  JOIN product_info p ON p.product_id = a.click_product_id
  WHERE a.click_product_id > -1
)
SELECT area, product_name, click_count, CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank
FROM (SELECT area, product_name, count(*) AS click_count FROM clicks GROUP BY area, product_name)
