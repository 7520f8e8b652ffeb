-- One row per session with its span, event count, fulfilment flag and the first
-- non-NULL value of each descriptive column by (event_at, event_id).
SELECT session_id,
       min(event_at) AS session_start,
       max(event_at) AS session_end,
       CAST(epoch(date_trunc('second', max(event_at))) - epoch(date_trunc('second', min(event_at))) AS BIGINT)
           AS session_duration_seconds,
       count(DISTINCT event_id) AS total_events,
       CAST(max(CASE WHEN event_type = 'order_fulfilled' THEN 1 ELSE 0 END) AS INTEGER) AS _is_order_fulfilled,
       first(customer_id ORDER BY event_at, event_id, customer_id) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
       first(customer_country ORDER BY event_at, event_id, customer_country) FILTER (WHERE customer_country IS NOT NULL) AS customer_country,
       first(acquisition_channel ORDER BY event_at, event_id, acquisition_channel) FILTER (WHERE acquisition_channel IS NOT NULL) AS acquisition_channel,
       first(device_type ORDER BY event_at, event_id, device_type) FILTER (WHERE device_type IS NOT NULL) AS device_type,
       first(order_id ORDER BY event_at, event_id, order_id) FILTER (WHERE order_id IS NOT NULL) AS order_id,
       first(total_amount ORDER BY event_at, event_id, total_amount) FILTER (WHERE total_amount IS NOT NULL) AS total_amount
FROM staged_events
GROUP BY session_id
