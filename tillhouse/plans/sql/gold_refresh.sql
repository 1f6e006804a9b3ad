SELECT 'gold_avg_order_value' AS mart, order_id, customer_id, order_date, order_total,
       avg(order_total) OVER () AS overall_avg_order_value, NULL::BIGINT AS ticket_count
FROM measured_orders
UNION ALL
SELECT 'gold_tickets_per_order', order_id, customer_id, order_date, NULL, NULL, ticket_count
FROM measured_orders
