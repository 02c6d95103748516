-- Expected result: steps from each page to the next page of the session, with their share of the page's views.
WITH views AS (
  SELECT page_id, lead(page_id) OVER (PARTITION BY session_id, user_id ORDER BY action_time, page_id) AS next_page
  FROM (SELECT DISTINCT * FROM user_visit_action)
),
totals AS (SELECT page_id, count(*) AS from_views FROM views GROUP BY page_id)
SELECT v.page_id AS from_page, v.next_page AS to_page, count(*) AS steps, t.from_views,
       count(*) / t.from_views AS conversion_rate
FROM views v JOIN totals t ON t.page_id = v.page_id
WHERE v.next_page IS NOT NULL
GROUP BY v.page_id, v.next_page, t.from_views
