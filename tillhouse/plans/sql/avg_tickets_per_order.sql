SELECT avg(ticket_count) AS avg_tickets_per_order FROM measured_orders
