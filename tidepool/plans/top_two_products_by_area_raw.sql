-- Expected result of the sibling report: per area, the product names of rank 1 and 2 by joined clicks, with unrounded city-share remarks.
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
         string_agg(city || (CASE WHEN (CAST(n AS DOUBLE) / CAST(total AS DOUBLE) * 100) >= 0.001 THEN CAST((CAST(n AS DOUBLE) / CAST(total AS DOUBLE) * 100) AS VARCHAR) ELSE
  substr(ltrim(replace(regexp_replace(CAST((CAST(n AS DOUBLE) / CAST(total AS DOUBLE) * 100) AS VARCHAR), 'e.*$', ''), '.', ''), '0'), 1, 1) || '.' ||
  coalesce(nullif(substr(ltrim(replace(regexp_replace(CAST((CAST(n AS DOUBLE) / CAST(total AS DOUBLE) * 100) AS VARCHAR), 'e.*$', ''), '.', ''), '0'), 2), ''), '0') ||
  'E' || CAST(CAST(floor(log10((CAST(n AS DOUBLE) / CAST(total AS DOUBLE) * 100))) AS BIGINT) AS VARCHAR) END) || '%', ', ' ORDER BY pos) FILTER (WHERE pos <= 2)
         || CASE WHEN max(cities) >= 3
                 THEN ', 其他 ' || (CASE WHEN (CAST(sum(n) FILTER (WHERE pos > 2) AS DOUBLE) / CAST(total AS DOUBLE) * 100) >= 0.001 THEN CAST((CAST(sum(n) FILTER (WHERE pos > 2) AS DOUBLE) / CAST(total AS DOUBLE) * 100) AS VARCHAR) ELSE
  substr(ltrim(replace(regexp_replace(CAST((CAST(sum(n) FILTER (WHERE pos > 2) AS DOUBLE) / CAST(total AS DOUBLE) * 100) AS VARCHAR), 'e.*$', ''), '.', ''), '0'), 1, 1) || '.' ||
  coalesce(nullif(substr(ltrim(replace(regexp_replace(CAST((CAST(sum(n) FILTER (WHERE pos > 2) AS DOUBLE) / CAST(total AS DOUBLE) * 100) AS VARCHAR), 'e.*$', ''), '.', ''), '0'), 2), ''), '0') ||
  'E' || CAST(CAST(floor(log10((CAST(sum(n) FILTER (WHERE pos > 2) AS DOUBLE) / CAST(total AS DOUBLE) * 100))) AS BIGINT) AS VARCHAR) END) || '%'
                 ELSE '' END AS remark
  FROM ordered
  GROUP BY  area, product_name, total
)
SELECT area, product_name, click_count, remark, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank FROM remarks
) WHERE rank < 3
