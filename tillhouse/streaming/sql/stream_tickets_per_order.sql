SELECT order_id, customer_id, order_date, ticket_count FROM measured_orders
