SELECT count(*) AS order_count, avg(order_total) AS overall_avg_order_value FROM measured_orders
