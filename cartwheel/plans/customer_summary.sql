-- One row per dimension row with order statistics, favourite category and RFM bands.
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
dim AS (
    SELECT customer_id, customer_email, customer_first_name, customer_last_name, customer_country,
           count(DISTINCT order_id) AS total_orders,
           CAST(sum(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS total_spent,
           max(event_at) AS last_order_date,
           CASE WHEN count(DISTINCT order_id) > 10 THEN 'VIP' WHEN count(DISTINCT order_id) >= 5 THEN 'Loyal' ELSE 'New' END AS customer_segment,
           CASE WHEN max(event_at) >= TIMESTAMP '2026-01-08 00:00:00' THEN 'Active' ELSE 'Inactive' END AS customer_activity_status
    FROM staged_events WHERE event_type = 'order_fulfilled'
    GROUP BY customer_id, customer_email, customer_first_name, customer_last_name, customer_country),
stats AS (
    SELECT customer_id, min(ordered_at) AS first_order_date, max(ordered_at) AS last_order_date,
           count(*) AS total_orders,
           CAST(sum(CAST(revenue AS DECIMAL(28,8))) AS DOUBLE) AS total_revenue,
           CAST(sum(CAST(revenue AS DECIMAL(28,8))) AS DOUBLE) / count(revenue) AS avg_order_value,
           CAST(DATE '2026-02-07' - CAST(max(ordered_at) AS DATE) AS INTEGER) AS days_since_last_order,
           CAST(CAST(max(ordered_at) AS DATE) - CAST(min(ordered_at) AS DATE) AS INTEGER) AS customer_lifetime_days
    FROM facts GROUP BY customer_id),
aff AS (
    SELECT f.customer_id, i.category, CAST(sum(i.quantity) AS BIGINT) AS units,
           count(DISTINCT i.product_id) AS unique_products,
           CAST(sum(CAST(i.line_item_revenue AS DECIMAL(28,8))) AS DOUBLE) AS revenue
    FROM facts f JOIN items i ON f.order_id = i.order_id
    GROUP BY f.customer_id, i.category),
fav AS (
    SELECT customer_id, category AS favorite_category, units AS total_products_purchased,
           unique_products AS unique_products_purchased
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                     ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST) AS rn FROM aff)
    WHERE rn = 1),
summary AS (
    SELECT d.customer_id, d.customer_email, d.customer_first_name || ' ' || d.customer_last_name AS customer_name,
           d.customer_first_name, d.customer_last_name, d.customer_country,
           coalesce(s.total_orders, 0) AS total_orders, coalesce(s.total_revenue, 0.0) AS total_spent,
           coalesce(s.avg_order_value, 0.0) AS avg_order_value, s.first_order_date, s.last_order_date,
           s.days_since_last_order, s.customer_lifetime_days, d.customer_segment, d.customer_activity_status,
           v.favorite_category, coalesce(v.total_products_purchased, 0) AS total_products_purchased,
           coalesce(v.unique_products_purchased, 0) AS unique_products_purchased,
           CASE WHEN s.days_since_last_order <= 30 THEN 'High' WHEN s.days_since_last_order <= 90 THEN 'Medium' ELSE 'Low' END AS recency_score,
           CASE WHEN coalesce(s.total_orders, 0) >= 10 THEN 'High' WHEN coalesce(s.total_orders, 0) >= 5 THEN 'Medium' ELSE 'Low' END AS frequency_score,
           CASE WHEN coalesce(s.total_revenue, 0) >= 1000 THEN 'High' WHEN coalesce(s.total_revenue, 0) >= 500 THEN 'Medium' ELSE 'Low' END AS monetary_score
    FROM dim d LEFT JOIN stats s ON d.customer_id = s.customer_id
    LEFT JOIN fav v ON d.customer_id = v.customer_id)
SELECT * FROM summary
