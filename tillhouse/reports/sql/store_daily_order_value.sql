SELECT store_id, order_date::DATE AS order_day, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       sum(order_total) AS revenue, avg(order_total) AS avg_order_value
FROM measured_orders
WHERE order_date IS NOT NULL
GROUP BY ALL
