-- Expected result: click count and two-decimal remark of every (area, product name).
WITH clicks AS (
  SELECT a.*, c.area, c.city_name, p.product_name
  FROM user_visit_action a
  JOIN city_info c ON a.city_id = c.city_id
  JOIN product_info p ON p.product_id = a.click_product_id
  WHERE a.click_product_id > -1
),
city_counts AS (
  SELECT  area, product_name, coalesce(city_name, 'null') AS city, count(*) AS n
  FROM clicks GROUP BY ALL
),
ordered AS (
  SELECT *,
         sum(n) OVER (PARTITION BY  area, product_name) AS total,
         count(*) OVER (PARTITION BY  area, product_name) AS cities,
         row_number() OVER (PARTITION BY  area, product_name ORDER BY n DESC, city) AS pos
  FROM city_counts
),
remarks AS (
  SELECT  area, product_name, CAST(total AS BIGINT) AS click_count,
         string_agg(city || ' ' || CAST(CAST(round(CAST(CAST(CAST(n AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(38, 2)) AS VARCHAR) || '%', ',' ORDER BY pos) FILTER (WHERE pos <= 2)
         || CASE WHEN max(cities) >= 3
                 THEN '，其他 ' || CAST(CAST(round(CAST(CAST(CAST(sum(n) FILTER (WHERE pos > 2) AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(38, 2)) AS VARCHAR) || '%'
                 ELSE '' END AS remark
  FROM ordered
  GROUP BY  area, product_name, total
)
SELECT area, product_name, click_count, remark FROM remarks
