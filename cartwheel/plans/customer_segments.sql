-- Purchase-history rows labelled by distinct order count.
SELECT customer_id, customer_email, customer_first_name, customer_last_name, customer_country,
       count(DISTINCT order_id) AS total_orders,
       CASE WHEN count(DISTINCT order_id) > 10 THEN 'VIP'
            WHEN count(DISTINCT order_id) >= 5 THEN 'Loyal'
            ELSE 'New' END AS customer_segment
FROM staged_events
WHERE event_type = 'order_fulfilled'
GROUP BY customer_id, customer_email, customer_first_name, customer_last_name, customer_country
