WITH stores AS (
    SELECT id AS store_id, min(name) AS store_name, min(district) AS district
    FROM raw_stores GROUP BY id
), contacts AS (
    SELECT id AS customer_id, email FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, email DESC NULLS LAST) = 1
)
SELECT order_id, customer_id, order_date, order_total, ticket_count, store_name, district, email
FROM measured_orders LEFT JOIN stores USING (store_id) LEFT JOIN contacts USING (customer_id)
