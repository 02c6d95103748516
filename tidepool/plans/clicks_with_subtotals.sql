-- Expected result: joined clicks for every choice of columns from day, area and category.
SELECT a.action_date AS day, c.area, a.click_category_id AS category,
       grouping(a.action_date) = 1 AS all_days, grouping(c.area) = 1 AS all_areas, grouping(a.click_category_id) = 1 AS all_categories,
       count(*) AS click_count
FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id JOIN product_info p ON a.click_product_id = p.product_id
WHERE a.click_product_id > -1
GROUP BY CUBE (a.action_date, c.area, a.click_category_id)
