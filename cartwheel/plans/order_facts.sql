-- Fulfilment events with channel and device from the session's first non-NULL values.
WITH s AS (
    SELECT session_id,
           first(acquisition_channel ORDER BY event_at, event_id, acquisition_channel) FILTER (WHERE acquisition_channel IS NOT NULL) AS acquisition_channel,
           first(device_type ORDER BY event_at, event_id, device_type) FILTER (WHERE device_type IS NOT NULL) AS device_type
    FROM staged_events GROUP BY session_id)
SELECT e.order_id, e.customer_id, e.event_at AS ordered_at, e.total_amount AS revenue, e.tax_amount,
       e.shipping_amount, e.session_id, s.acquisition_channel, s.device_type
FROM staged_events e LEFT JOIN s ON e.session_id = s.session_id
WHERE e.event_type = 'order_fulfilled'
