SELECT id, order_date, moment AS ordered_at
FROM raw_orders LEFT JOIN moments ON time_text = order_date
