-- Keys seen more than once in staging, the customer dimension and wide orders.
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
dim AS (
    SELECT customer_id, customer_email, customer_first_name, customer_last_name, customer_country,
           count(DISTINCT order_id) AS total_orders,
           CAST(sum(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS total_spent,
           max(event_at) AS last_order_date,
           CASE WHEN count(DISTINCT order_id) > 10 THEN 'VIP' WHEN count(DISTINCT order_id) >= 5 THEN 'Loyal' ELSE 'New' END AS customer_segment,
           CASE WHEN max(event_at) >= TIMESTAMP '2026-01-08 00:00:00' THEN 'Active' ELSE 'Inactive' END AS customer_activity_status,
           TIMESTAMPTZ '2026-02-07 00:00:00+00' AS processed_at
    FROM staged_events WHERE event_type = 'order_fulfilled'
    GROUP BY customer_id, customer_email, customer_first_name, customer_last_name, customer_country),
wide AS (
    SELECT f.order_id, f.ordered_at, f.revenue, f.tax_amount, f.shipping_amount,
           f.revenue + f.tax_amount + f.shipping_amount AS total_order_value,
           f.customer_id, d.customer_email, d.customer_first_name || ' ' || d.customer_last_name AS customer_name,
           d.customer_first_name, d.customer_last_name, d.customer_country, d.customer_segment,
           d.customer_activity_status, d.total_orders AS customer_lifetime_orders,
           d.total_spent AS customer_lifetime_value, f.session_id, f.acquisition_channel, f.device_type,
           coalesce(d.total_orders = 1, false) AS is_first_order,
           CAST(CAST(f.ordered_at AS DATE) - CAST(d.last_order_date AS DATE) AS INTEGER) AS days_since_previous_order,
           CAST(f.ordered_at AS DATE) AS order_date, CAST(year(f.ordered_at) AS INTEGER) AS order_year,
           CAST(month(f.ordered_at) AS INTEGER) AS order_month, CAST(quarter(f.ordered_at) AS INTEGER) AS order_quarter,
           CAST(dayofweek(f.ordered_at) AS INTEGER) AS order_day_of_week, CAST(hour(f.ordered_at) AS INTEGER) AS order_hour
    FROM facts f LEFT JOIN dim d ON f.customer_id = d.customer_id)
SELECT 'stg_events' AS table_name, event_id AS key_value, count(*) AS occurrences FROM staged_events
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'dim_customers', customer_id, count(*) FROM dim WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'analytics_orders', order_id, count(*) FROM wide WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
