-- Full customer dimension as of 2026-02-07, stamped with that run time.
WITH h AS (
    SELECT customer_id, customer_email, customer_first_name, customer_last_name, customer_country,
           count(DISTINCT order_id) AS total_orders,
           CAST(sum(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS total_spent,
           max(event_at) AS last_order_date
    FROM staged_events WHERE event_type = 'order_fulfilled'
    GROUP BY customer_id, customer_email, customer_first_name, customer_last_name, customer_country)
SELECT *,
       CASE WHEN total_orders > 10 THEN 'VIP' WHEN total_orders >= 5 THEN 'Loyal' ELSE 'New' END AS customer_segment,
       CASE WHEN last_order_date >= TIMESTAMP '2026-01-08 00:00:00' THEN 'Active' ELSE 'Inactive' END AS customer_activity_status,
       TIMESTAMPTZ '2026-02-07 00:00:00+00' AS processed_at
FROM h
