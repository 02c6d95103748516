-- Expected result: each product's share of the joined clicks of its day and area.
WITH counts AS (
  SELECT a.action_date, c.area, p.product_name, count(*) AS click_count
  FROM user_visit_action a
  JOIN city_info c ON c.city_id = a.city_id
  JOIN product_info p ON p.product_id = a.click_product_id
  WHERE a.click_product_id > -1
  GROUP BY a.action_date, c.area, p.product_name
)
SELECT *, CAST(sum(click_count) OVER day AS BIGINT) AS area_clicks, click_count / sum(click_count) OVER day AS share
FROM counts WINDOW day AS (PARTITION BY action_date, area)
