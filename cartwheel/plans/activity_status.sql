-- Purchase-history rows labelled by the last order against midnight 30 days before 2026-02-07.
SELECT customer_id, customer_email, customer_first_name, customer_last_name, customer_country,
       max(event_at) AS last_order_date,
       CASE WHEN max(event_at) >= TIMESTAMP '2026-01-08 00:00:00' THEN 'Active' ELSE 'Inactive' END
           AS customer_activity_status
FROM staged_events
WHERE event_type = 'order_fulfilled'
GROUP BY customer_id, customer_email, customer_first_name, customer_last_name, customer_country
