-- Product pairs bought together, with order counts and support.
WITH items AS (
    SELECT order_id, it.product.id AS product_id, it.product.name AS product_name,
           it.product.category AS category, it.product.price AS unit_price,
           CAST(round(CAST(it.quantity AS DECIMAL(38,6)), 0) AS BIGINT) AS quantity,
           it.product.price * CAST(round(CAST(it.quantity AS DECIMAL(38,6)), 0) AS BIGINT) AS line_item_revenue
    FROM (SELECT order_id, unnest(order_items) AS it FROM staged_events
          WHERE event_type = 'order_fulfilled' AND order_items IS NOT NULL)),
b AS (SELECT DISTINCT order_id, product_id FROM items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders,
       count(*) / (SELECT count(DISTINCT order_id) FROM b) AS support
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY x.product_id, y.product_id
