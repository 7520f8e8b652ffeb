-- Top 10 products per category by revenue (ties by product id), with units and orders.
WITH items AS (
    SELECT order_id, it.product.id AS product_id, it.product.name AS product_name,
           it.product.category AS category, it.product.price AS unit_price,
           CAST(round(CAST(it.quantity AS DECIMAL(38,6)), 0) AS BIGINT) AS quantity,
           it.product.price * CAST(round(CAST(it.quantity AS DECIMAL(38,6)), 0) AS BIGINT) AS line_item_revenue
    FROM (SELECT order_id, unnest(order_items) AS it FROM staged_events
          WHERE event_type = 'order_fulfilled' AND order_items IS NOT NULL)),
p AS (SELECT category, product_id, CAST(sum(CAST(line_item_revenue AS DECIMAL(28,8))) AS DOUBLE) AS revenue,
           CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders FROM items GROUP BY category, product_id)
SELECT category, rank, product_id, revenue, units, orders FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER) AS rank
    FROM p) WHERE rank <= 10
