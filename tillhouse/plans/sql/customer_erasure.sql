WITH dormant AS (
    SELECT id AS customer_id, true AS is_erased
    FROM (SELECT id, loaded_at FROM raw_customers UNION ALL SELECT user_id, loaded_at FROM raw_orders)
    GROUP BY id HAVING max(loaded_at) < '2024-07-01'
), their_orders AS (
    SELECT DISTINCT order_id, is_erased FROM order_rows JOIN dormant USING (customer_id)
)
SELECT 'gold_avg_order_value' AS table_name, if(is_erased, NULL, customer_id) AS customer_id,
       order_id, if(is_erased, NULL, note) AS personal_text
FROM order_rows LEFT JOIN dormant USING (customer_id)
UNION ALL SELECT 'dim_customers', id, NULL, email
FROM raw_customers ANTI JOIN dormant ON id = customer_id
UNION ALL SELECT 'tickets', NULL, order_id, if(is_erased, NULL, message)
FROM raw_tickets LEFT JOIN their_orders USING (order_id)
