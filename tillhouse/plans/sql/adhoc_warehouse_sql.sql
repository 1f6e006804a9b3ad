SELECT district, count(DISTINCT store_id) AS store_count, count(*) AS order_count,
       count(*) - count(order_date) AS undated_orders,
       avg(order_total) AS avg_order_value, avg(ticket_count) AS tickets_per_order
FROM measured_orders
LEFT JOIN (SELECT id, min(district) AS district FROM raw_stores GROUP BY id) ON id = store_id
GROUP BY district
