-- Orders cancelled strictly after their earliest fulfilment.
WITH f AS (SELECT order_id, event_at AS fulfilled_at, total_amount AS revenue FROM (
           SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_at, event_id, total_amount) AS rn
           FROM staged_events WHERE event_type = 'order_fulfilled' AND order_id IS NOT NULL) WHERE rn = 1)
SELECT f.order_id, f.fulfilled_at, min(c.event_at) AS cancelled_at, f.revenue
FROM f JOIN staged_events c ON c.order_id = f.order_id AND c.event_type = 'order_cancelled' AND c.event_at > f.fulfilled_at
GROUP BY f.order_id, f.fulfilled_at, f.revenue
