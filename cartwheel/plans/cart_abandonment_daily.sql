-- Per session start day: cart sessions, abandoned ones and their share.
WITH s AS (SELECT session_id, min(event_at) AS st, bool_or(event_type = 'cart_add') AS cart,
           bool_or(event_type = 'cart_abandon') AS ab FROM staged_events GROUP BY session_id)
SELECT CAST(st AS DATE) AS session_date, count(*) AS cart_sessions, count(*) FILTER (WHERE ab) AS abandoned_sessions,
       (count(*) FILTER (WHERE ab)) / count(*) AS abandonment_rate
FROM s WHERE cart GROUP BY ALL
