-- Sessions and fulfilled sessions per first channel and device.
WITH s AS (SELECT session_id,
           first(acquisition_channel ORDER BY event_at, event_id, acquisition_channel) FILTER (WHERE acquisition_channel IS NOT NULL) AS acquisition_channel,
           first(device_type ORDER BY event_at, event_id, device_type) FILTER (WHERE device_type IS NOT NULL) AS device_type,
           max(CASE WHEN event_type = 'order_fulfilled' THEN 1 ELSE 0 END) AS f
           FROM staged_events GROUP BY session_id)
SELECT acquisition_channel, device_type, count(*) AS sessions, CAST(sum(f) AS BIGINT) AS fulfilled_sessions,
       sum(f) / count(*) AS conversion_rate
FROM s GROUP BY acquisition_channel, device_type
