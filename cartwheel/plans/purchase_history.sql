-- Fulfilment events grouped by the full stored profile.
SELECT customer_id, customer_email, customer_first_name, customer_last_name, customer_country,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS total_spent,
       max(event_at) AS last_order_date
FROM staged_events
WHERE event_type = 'order_fulfilled'
GROUP BY ALL
