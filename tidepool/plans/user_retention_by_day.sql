-- Expected result: users active again, per first day and days since then.
WITH active AS (SELECT DISTINCT user_id, CAST(make_timestamp(epoch_us(action_time)) AS DATE) AS day FROM user_visit_action),
firsts AS (SELECT user_id, min(day) AS first_day FROM active GROUP BY user_id),
cohorts AS (SELECT first_day, count(*) AS cohort_users FROM firsts GROUP BY first_day)
SELECT CAST(f.first_day AS VARCHAR) AS first_day, CAST(a.day - f.first_day AS INTEGER) AS days_later,
       count(*) AS active_users, c.cohort_users, count(*) / c.cohort_users AS retention
FROM active a JOIN firsts f ON f.user_id = a.user_id JOIN cohorts c ON c.first_day = f.first_day
GROUP BY f.first_day, a.day, c.cohort_users
