-- Sessions reaching each funnel step, and the share of the previous step.
WITH steps AS (SELECT * FROM (VALUES (1, 'product_view'), (2, 'cart_add'), (3, 'checkout_start'), (4, 'order_create'),
           (5, 'order_paid'), (6, 'order_fulfilled')) t(step_order, event_type)),
n AS (SELECT s.step_order, s.event_type, count(DISTINCT e.session_id) AS sessions
           FROM steps s LEFT JOIN staged_events e ON e.event_type = s.event_type GROUP BY ALL)
SELECT CAST(step_order AS INTEGER) AS step_order, event_type, sessions,
       CAST(sessions AS DOUBLE) / nullif(lag(sessions) OVER (ORDER BY step_order), 0) AS rate
FROM n
