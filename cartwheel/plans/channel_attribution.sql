-- Revenue per month and channel by first touch, last touch and equal shares over the touches of each order.
WITH sess AS (
    SELECT session_id, min(event_at) AS session_start,
           first(customer_id ORDER BY event_at, event_id, customer_id) AS customer_id,
           first(acquisition_channel ORDER BY event_at, event_id, acquisition_channel)
               FILTER (WHERE acquisition_channel IS NOT NULL) AS channel
    FROM staged_events GROUP BY session_id),
ord AS (
    SELECT order_id, customer_id, session_id, event_at, coalesce(total_amount, 0) AS amount
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_at, event_id, processed_at) AS rn
          FROM staged_events WHERE event_type = 'order_fulfilled' AND order_id IS NOT NULL)
    WHERE rn = 1),
touch AS (
    SELECT o.order_id, o.event_at, o.amount, s.channel,
           row_number() OVER (PARTITION BY o.order_id ORDER BY s.session_start, s.session_id) AS place,
           count(*) OVER (PARTITION BY o.order_id) AS n
    FROM ord o LEFT JOIN sess s
      ON s.customer_id = o.customer_id AND s.channel IS NOT NULL AND s.session_start <= o.event_at
     AND s.session_start >= o.event_at - INTERVAL 30 DAY
     AND (o.customer_id <> 'guest' OR s.session_id = o.session_id))
SELECT CAST(date_trunc('month', event_at) AS DATE) AS order_month, channel AS acquisition_channel,
       sum(CASE WHEN place = 1 THEN amount ELSE 0 END) AS first_touch_revenue,
       sum(CASE WHEN place = n THEN amount ELSE 0 END) AS last_touch_revenue,
       sum(amount / n) AS linear_revenue
FROM touch GROUP BY ALL
