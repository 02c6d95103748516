-- Expected result: valid clicks whose city or product id has no dimension row, per kind and missing id.
WITH clicks AS (SELECT * FROM user_visit_action WHERE click_product_id > -1)
SELECT 'city' AS kind, city_id AS missing_id, count(*) AS click_count
FROM clicks a WHERE NOT EXISTS (SELECT 1 FROM city_info c WHERE c.city_id = a.city_id)
GROUP BY city_id
UNION ALL
SELECT 'product' AS kind, click_product_id AS missing_id, count(*) AS click_count
FROM clicks a WHERE NOT EXISTS (SELECT 1 FROM product_info p WHERE p.product_id = a.click_product_id)
GROUP BY click_product_id
