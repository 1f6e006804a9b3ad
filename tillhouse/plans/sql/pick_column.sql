SELECT order_item_id, 'price' AS price_column, price AS unit_price FROM kiosk_lines
