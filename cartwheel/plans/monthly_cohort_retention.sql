-- Share of each first-order month's customers ordering in each later month.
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
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', ordered_at) AS DATE) AS m FROM facts
           WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY customer_id),
p AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS month_offset,
                  count(*) AS customers FROM a JOIN c ON a.customer_id = c.customer_id GROUP BY ALL)
SELECT p.cohort_month, p.month_offset, p.customers, z.customers AS cohort_size, p.customers / z.customers AS retention
FROM p JOIN p z ON p.cohort_month = z.cohort_month AND z.month_offset = 0
