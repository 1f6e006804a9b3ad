SELECT order_id, customer_id, ordered_at, store_id, kiosk_orders.order_total AS source_order_total,
       coalesce(total, 0) AS order_total, avg(coalesce(total, 0)) OVER () AS overall_avg_order_value
FROM kiosk_orders
LEFT JOIN (SELECT order_id, sum(price) AS total FROM kiosk_lines GROUP BY order_id) USING (order_id)
