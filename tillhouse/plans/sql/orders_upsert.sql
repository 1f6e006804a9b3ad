SELECT id AS order_id, user_id AS customer_id, moment AS order_date, status, store_id, loaded_at
FROM raw_orders LEFT JOIN moments ON time_text = raw_orders.order_date
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY loaded_at DESC, status DESC NULLS LAST, user_id DESC NULLS LAST,
             store_id DESC NULLS LAST, raw_orders.order_date DESC NULLS LAST) = 1
