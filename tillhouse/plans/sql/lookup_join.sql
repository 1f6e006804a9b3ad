SELECT order_item_id, order_id, i.sku, i.name AS name_x, p.name AS name_y, price
FROM kiosk_items i LEFT JOIN kiosk_products p ON i.sku IS NOT DISTINCT FROM p.sku
