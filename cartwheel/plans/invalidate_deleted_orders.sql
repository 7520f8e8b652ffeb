-- Order history with open versions of vanished orders closed at 2026-02-07.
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
src AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ordered_at DESC NULLS LAST,
                   customer_id, revenue, tax_amount, shipping_amount, session_id, acquisition_channel, device_type) AS rn
                   FROM facts WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT h.order_id, h.customer_id, h.ordered_at, h.revenue, h.tax_amount, h.shipping_amount, h.session_id,
       h.acquisition_channel, h.device_type, h.valid_from,
       CASE WHEN h.valid_to IS NULL AND h.order_id NOT IN (SELECT order_id FROM src) THEN TIMESTAMP '2026-02-07 00:00:00'
            ELSE h.valid_to END AS valid_to
FROM order_history h
