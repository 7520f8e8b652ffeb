-- Required staging columns that are NULL, plus total_amount on fulfilment rows.
SELECT event_id, 'event_id' AS column_name, event_at FROM staged_events WHERE event_id IS NULL
UNION ALL SELECT event_id, 'session_id', event_at FROM staged_events WHERE session_id IS NULL
UNION ALL SELECT event_id, 'event_at', event_at FROM staged_events WHERE event_at IS NULL
UNION ALL SELECT event_id, 'customer_id', event_at FROM staged_events WHERE customer_id IS NULL
UNION ALL SELECT event_id, 'total_amount', event_at FROM staged_events WHERE event_type = 'order_fulfilled' AND total_amount IS NULL
