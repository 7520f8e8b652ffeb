-- Item rows with order, customer and session context, as of 2026-02-07.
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
    GROUP BY customer_id, customer_email, customer_first_name, customer_last_name, customer_country)
SELECT i.product_id, i.product_name, i.category, i.unit_price, i.quantity, i.line_item_revenue,
       f.order_id, f.ordered_at, f.revenue AS total_order_revenue, f.tax_amount AS order_tax,
       f.shipping_amount AS order_shipping, f.customer_id, d.customer_email,
       d.customer_first_name || ' ' || d.customer_last_name AS customer_name, d.customer_country,
       d.customer_segment, d.customer_activity_status, f.session_id, f.acquisition_channel, f.device_type,
       sign(i.line_item_revenue) * sign(f.revenue) * CAST((20000 * abs(CAST(CAST(i.line_item_revenue AS DECIMAL(28,6)) * 1000000 AS HUGEINT)) + abs(CAST(CAST(f.revenue AS DECIMAL(28,6)) * 1000000 AS HUGEINT)))
            // nullif(2 * abs(CAST(CAST(f.revenue AS DECIMAL(28,6)) * 1000000 AS HUGEINT)), 0) AS DOUBLE) / 100 AS pct_of_order_revenue,
       coalesce(d.total_orders = 1, false) AS is_first_order,
       CAST(f.ordered_at AS DATE) AS order_date, CAST(year(f.ordered_at) AS INTEGER) AS order_year,
       CAST(month(f.ordered_at) AS INTEGER) AS order_month, CAST(quarter(f.ordered_at) AS INTEGER) AS order_quarter,
       CAST(dayofweek(f.ordered_at) AS INTEGER) AS order_day_of_week
FROM items i JOIN facts f ON i.order_id = f.order_id
LEFT JOIN dim d ON f.customer_id = d.customer_id
