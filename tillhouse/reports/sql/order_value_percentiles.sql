SELECT service_type, count(*) AS order_count,
       quantile_cont(order_total, 0.25) AS p25, quantile_cont(order_total, 0.5) AS p50,
       quantile_cont(order_total, 0.75) AS p75, quantile_cont(order_total, 0.99) AS p99
FROM measured_orders
GROUP BY service_type
