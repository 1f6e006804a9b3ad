SELECT * EXCLUDE (order_total) FROM measured_orders
