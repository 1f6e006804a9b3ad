SELECT order_id, store_id, order_date, ticket_id, ticket_created_at
FROM order_rows JOIN ticket_rows USING (order_id)
WHERE ticket_id IS NOT NULL
  AND ticket_created_at BETWEEN order_date AND order_date + INTERVAL 48 HOURS
