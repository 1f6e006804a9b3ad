WITH located AS (
    SELECT district, store_id, date_trunc('month', order_date)::DATE AS order_month, order_total
    FROM measured_orders
    LEFT JOIN (SELECT id, min(district) AS district FROM raw_stores GROUP BY id) ON id = store_id
)
SELECT CASE grouping(district, store_id, order_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'store' WHEN 3 THEN 'district' ELSE 'all' END AS grain,
       district, store_id, order_month,
       count(*) AS order_count, sum(order_total) AS revenue, avg(order_total) AS avg_order_value
FROM located
GROUP BY ROLLUP (district, store_id, order_month)
HAVING count(*) > 0
