SELECT * EXCLUDE (ticket_count), avg(order_total) OVER () AS overall_avg_order_value
FROM measured_orders
