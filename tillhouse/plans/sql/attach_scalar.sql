SELECT id AS order_item_id, quantity, avg(quantity) OVER () AS avg_quantity FROM raw_items
