-- Expected result: per (area, product name), the click count of every city (a null name as 'null') and the total.
WITH clicks AS (
  SELECT a.*, c.area, c.city_name, p.product_name
  FROM user_visit_action a
  JOIN city_info c ON a.city_id = c.city_id
  JOIN product_info p ON p.product_id = a.click_product_id
  WHERE a.click_product_id > -1
),
city_counts AS (SELECT area, product_name, coalesce(city_name, 'null') AS city, count(*) AS n FROM clicks GROUP BY ALL)
SELECT area, product_name, map_from_entries(list(struct_pack(k := city, v := n) ORDER BY city)) AS city_counts, CAST(sum(n) AS BIGINT) AS total
FROM city_counts GROUP BY area, product_name
