-- One row per element of each event's item list, quantity rounded half away from zero.
SELECT event_id, order_id, customer_id, event_at, event_type,
       it.product.id AS product_id, it.product.name AS product_name, it.product.category AS category,
       it.product.price AS unit_price,
       CAST(round(CAST(it.quantity AS DECIMAL(38,6)), 0) AS BIGINT) AS quantity
FROM (SELECT *, unnest(order_items) AS it FROM staged_events WHERE order_items IS NOT NULL)
