SELECT order_id, ordered_at, ticket_id, ticket_created_at,
       (epoch_us(ticket_created_at) - epoch_us(ordered_at)) // 1000000 AS wait_seconds
FROM (SELECT order_id, min(order_date) AS ordered_at FROM order_rows GROUP BY order_id)
JOIN ticket_rows USING (order_id)
WHERE ticket_id IS NOT NULL AND ticket_created_at >= ordered_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ticket_created_at, ticket_id) = 1
