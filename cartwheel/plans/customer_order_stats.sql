-- Per customer id over order fact rows, as of 2026-02-07.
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
stats AS (
    SELECT customer_id, min(ordered_at) AS first_order_date, max(ordered_at) AS last_order_date,
           count(*) AS total_orders,
           CAST(sum(CAST(revenue AS DECIMAL(28,8))) AS DOUBLE) AS total_revenue,
           CAST(sum(CAST(revenue AS DECIMAL(28,8))) AS DOUBLE) / count(revenue) AS avg_order_value,
           CAST(DATE '2026-02-07' - CAST(max(ordered_at) AS DATE) AS INTEGER) AS days_since_last_order,
           CAST(CAST(max(ordered_at) AS DATE) - CAST(min(ordered_at) AS DATE) AS INTEGER) AS customer_lifetime_days
    FROM facts GROUP BY customer_id)
SELECT * FROM stats
