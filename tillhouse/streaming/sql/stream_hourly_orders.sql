SELECT store_id, date_trunc('hour', order_date) AS hour_start,
       count(*) FILTER (loaded_at <= order_date + INTERVAL 24 HOURS) AS order_count,
       count(*) FILTER (loaded_at > order_date + INTERVAL 24 HOURS) AS late_count
FROM order_rows
WHERE order_date IS NOT NULL
GROUP BY ALL
