-- Expected result: every clicked product id ranked by its valid clicks, with no dimension join.
SELECT click_product_id, click_count, CAST(rank() OVER (ORDER BY click_count DESC) AS INTEGER) AS rank
FROM (SELECT click_product_id, count(*) AS click_count FROM user_visit_action WHERE click_product_id > -1 GROUP BY click_product_id)
