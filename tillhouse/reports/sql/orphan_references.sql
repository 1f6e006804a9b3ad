WITH orphans (child_column, missing_id) AS (
    SELECT 'raw_orders.user_id', user_id FROM raw_orders ANTI JOIN raw_customers p ON p.id = user_id
    UNION ALL
    SELECT 'raw_orders.store_id', store_id FROM raw_orders ANTI JOIN raw_stores p ON p.id = store_id
    UNION ALL
    SELECT 'raw_items.order_id', order_id FROM raw_items ANTI JOIN raw_orders p ON p.id = order_id
    UNION ALL
    SELECT 'raw_tickets.order_id', order_id
    FROM raw_tickets ANTI JOIN raw_orders p ON p.id = order_id
    UNION ALL
    SELECT 'raw_items.product_id', product_id
    FROM raw_items ANTI JOIN raw_products p ON p.id = product_id
    UNION ALL
    SELECT 'raw_supplies.product_id', product_id
    FROM raw_supplies ANTI JOIN raw_products p ON p.id = product_id
)
SELECT child_column, missing_id, count(*) AS row_count FROM orphans GROUP BY ALL
