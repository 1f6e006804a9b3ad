SELECT * FROM raw_tickets WHERE order_id IS NOT NULL
