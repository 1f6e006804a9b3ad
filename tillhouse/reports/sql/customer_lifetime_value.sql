SELECT id AS customer_id, count(order_total) AS order_count,
       coalesce(sum(order_total), 0) AS lifetime_value, avg(order_total) AS avg_order_value,
       coalesce(sum(ticket_count), 0)::BIGINT AS total_tickets,
       min(order_date) AS first_order_at, max(order_date) AS last_order_at
FROM (SELECT DISTINCT id FROM raw_customers WHERE id IS NOT NULL)
LEFT JOIN measured_orders ON measured_orders.customer_id = id
GROUP BY id
