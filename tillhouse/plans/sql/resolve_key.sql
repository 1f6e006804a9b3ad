SELECT order_item_id, order_id, sku AS product_id, name FROM kiosk_items
