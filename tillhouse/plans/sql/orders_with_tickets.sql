SELECT count(*) AS orders_with_tickets
FROM raw_orders
WHERE id IN (SELECT order_id FROM raw_tickets WHERE raw_tickets.id IS NOT NULL)
