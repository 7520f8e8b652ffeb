-- Per month: distinct orders and revenue of true first orders against repeats.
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
firsts AS (
    SELECT customer_id, order_id AS first_order FROM (
        SELECT customer_id, order_id, row_number() OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id) AS rn
        FROM facts WHERE customer_id IS NOT NULL AND order_id IS NOT NULL) WHERE rn = 1),
flagged AS (
    SELECT f.order_id, f.customer_id, f.ordered_at, f.revenue,
           coalesce(f.order_id = x.first_order, false) AS is_true_first_order
    FROM facts f LEFT JOIN firsts x ON f.customer_id = x.customer_id)
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS order_month,
       CASE WHEN is_true_first_order THEN 'first' ELSE 'repeat' END AS buyer_type,
       count(DISTINCT order_id) AS orders, CAST(sum(CAST(revenue AS DECIMAL(28,8))) AS DOUBLE) AS revenue
FROM flagged GROUP BY ALL
