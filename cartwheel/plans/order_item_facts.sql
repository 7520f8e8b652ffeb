-- Item rows of fulfilment events with line revenue.
SELECT order_id, it.product.id AS product_id, it.product.name AS product_name,
       it.product.category AS category, it.product.price AS unit_price,
       CAST(round(CAST(it.quantity AS DECIMAL(38,6)), 0) AS BIGINT) AS quantity,
       it.product.price * CAST(round(CAST(it.quantity AS DECIMAL(38,6)), 0) AS BIGINT) AS line_item_revenue
FROM (SELECT order_id, unnest(order_items) AS it FROM staged_events
      WHERE event_type = 'order_fulfilled' AND order_items IS NOT NULL)
