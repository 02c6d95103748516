-- Expected result: pairs of products in the same order.
WITH orders AS (
  SELECT row_number() OVER () AS n, order_product_ids FROM user_visit_action WHERE order_product_ids IS NOT NULL
),
parts AS (SELECT n, trim(unnest(string_split(order_product_ids, ',')), ' ') AS part FROM orders),
items AS (
  SELECT DISTINCT n, try_cast(part AS BIGINT) AS id
  FROM parts WHERE regexp_full_match(part, '[0-9]+') AND try_cast(part AS BIGINT) IS NOT NULL
),
single AS (SELECT id, count(*) AS orders FROM items GROUP BY id)
SELECT a.id AS product_a, b.id AS product_b, count(*) AS orders_together, x.orders AS orders_a, y.orders AS orders_b
FROM items a JOIN items b ON a.n = b.n AND a.id < b.id
JOIN single x ON x.id = a.id JOIN single y ON y.id = b.id
GROUP BY a.id, b.id, x.orders, y.orders
