-- Fulfilment events per country and currency: orders, buyers, unconverted revenue.
SELECT customer_country, currency, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers,
       CAST(sum(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS revenue
FROM staged_events WHERE event_type = 'order_fulfilled' GROUP BY customer_country, currency
