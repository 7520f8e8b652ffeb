-- Calendar parts of each fulfilment event's wall-clock time, Sunday = 0.
SELECT order_id, event_at AS ordered_at, CAST(event_at AS DATE) AS order_date,
       CAST(year(event_at) AS INTEGER) AS order_year, CAST(month(event_at) AS INTEGER) AS order_month,
       CAST(quarter(event_at) AS INTEGER) AS order_quarter, CAST(dayofweek(event_at) AS INTEGER) AS order_day_of_week,
       CAST(hour(event_at) AS INTEGER) AS order_hour
FROM staged_events WHERE event_type = 'order_fulfilled'
