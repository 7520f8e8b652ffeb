-- Next order history after new and changed orders (strictly later order time).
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
                   FROM facts WHERE order_id IS NOT NULL) WHERE rn = 1),
open_max AS (
    SELECT order_id, max(ordered_at) AS open_at, count(*) AS n_open FROM order_history WHERE valid_to IS NULL GROUP BY order_id),
decided AS (
    SELECT s.* FROM src s LEFT JOIN open_max o ON s.order_id = o.order_id
    WHERE o.n_open IS NULL OR s.ordered_at > o.open_at),
closing AS (
    SELECT d.order_id, d.ordered_at AS close_at FROM decided d JOIN open_max o ON d.order_id = o.order_id),
snap AS (
    SELECT h.order_id, h.customer_id, h.ordered_at, h.revenue, h.tax_amount, h.shipping_amount, h.session_id,
           h.acquisition_channel, h.device_type, h.valid_from,
           CASE WHEN h.valid_to IS NULL AND c.close_at IS NOT NULL THEN c.close_at ELSE h.valid_to END AS valid_to
    FROM order_history h LEFT JOIN closing c ON h.order_id = c.order_id
    UNION ALL
    SELECT order_id, customer_id, ordered_at, revenue, tax_amount, shipping_amount, session_id,
           acquisition_channel, device_type, ordered_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
    FROM decided)
SELECT * FROM snap
