-- Row count of the customer dimension.
WITH dim AS (
    SELECT customer_id, customer_email, customer_first_name, customer_last_name, customer_country,
           count(DISTINCT order_id) AS total_orders,
           CAST(sum(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS total_spent,
           max(event_at) AS last_order_date,
           CASE WHEN count(DISTINCT order_id) > 10 THEN 'VIP' WHEN count(DISTINCT order_id) >= 5 THEN 'Loyal' ELSE 'New' END AS customer_segment,
           CASE WHEN max(event_at) >= TIMESTAMP '2026-01-08 00:00:00' THEN 'Active' ELSE 'Inactive' END AS customer_activity_status,
           TIMESTAMPTZ '2026-02-07 00:00:00+00' AS processed_at
    FROM staged_events WHERE event_type = 'order_fulfilled'
    GROUP BY customer_id, customer_email, customer_first_name, customer_last_name, customer_country)
SELECT count(*) AS row_count FROM dim
