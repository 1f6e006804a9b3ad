SELECT order_id, customer_id, order_date, order_total,
       avg(order_total) OVER () AS overall_avg_order_value, ticket_count
FROM measured_orders
