-- Expected result: rows per (filed day, UTC day of the action) where the two differ.
SELECT action_date, event_date, count(*) AS row_count
FROM (SELECT action_date, strftime(make_timestamp(epoch_us(action_time)), '%Y-%m-%d') AS event_date FROM user_visit_action)
WHERE action_date <> event_date
GROUP BY action_date, event_date
