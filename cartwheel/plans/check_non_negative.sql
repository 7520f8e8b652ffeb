-- Events with a negative total, tax or shipping amount.
SELECT event_id, order_id, total_amount, tax_amount, shipping_amount FROM staged_events
WHERE total_amount < 0 OR tax_amount < 0 OR shipping_amount < 0
