SELECT product_id, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (ticket_count > 0) AS ticketed_orders,
       ticketed_orders / order_count AS ticket_rate
FROM raw_items JOIN (SELECT DISTINCT order_id, ticket_count FROM measured_orders) USING (order_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
