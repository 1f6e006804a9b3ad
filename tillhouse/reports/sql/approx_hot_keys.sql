WITH key_values (key_column, key_value) AS (
    SELECT 'raw_items.product_id', product_id FROM raw_items
    UNION ALL SELECT 'raw_items.order_id', order_id FROM raw_items
    UNION ALL SELECT 'raw_orders.user_id', user_id FROM raw_orders
    UNION ALL SELECT 'raw_orders.store_id', store_id FROM raw_orders
)
SELECT key_column, key_value, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY key_column))::BIGINT AS non_null_rows
FROM key_values
WHERE key_value IS NOT NULL
GROUP BY key_column, key_value
QUALIFY estimated_rows * 100 >= non_null_rows
