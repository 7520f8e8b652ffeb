-- Per customer and category over every (order row, item row) pair.
WITH sess AS (
    SELECT session_id,
           first(acquisition_channel ORDER BY event_at, event_id, acquisition_channel) FILTER (WHERE acquisition_channel IS NOT NULL) AS acquisition_channel,
           first(device_type ORDER BY event_at, event_id, device_type) FILTER (WHERE device_type IS NOT NULL) AS device_type
    FROM staged_events GROUP BY session_id),
facts AS (
    SELECT e.order_id, e.customer_id, e.event_at AS ordered_at, e.total_amount AS revenue, e.tax_amount,
           e.shipping_amount, e.session_id, s.acquisition_channel, s.device_type
    FROM staged_events e LEFT JOIN sess s ON e.session_id = s.session_id
    WHERE e.event_type = 'order_fulfilled'),
items AS (
    SELECT order_id, it.product.id AS product_id, it.product.name AS product_name,
           it.product.category AS category, it.product.price AS unit_price,
           CAST(round(CAST(it.quantity AS DECIMAL(38,6)), 0) AS BIGINT) AS quantity,
           it.product.price * CAST(round(CAST(it.quantity AS DECIMAL(38,6)), 0) AS BIGINT) AS line_item_revenue
    FROM (SELECT order_id, unnest(order_items) AS it FROM staged_events
          WHERE event_type = 'order_fulfilled' AND order_items IS NOT NULL)),
aff AS (
    SELECT f.customer_id, i.category, CAST(sum(i.quantity) AS BIGINT) AS units,
           count(DISTINCT i.product_id) AS unique_products,
           CAST(sum(CAST(i.line_item_revenue AS DECIMAL(28,8))) AS DOUBLE) AS revenue
    FROM facts f JOIN items i ON f.order_id = i.order_id
    GROUP BY f.customer_id, i.category)
SELECT * FROM aff
