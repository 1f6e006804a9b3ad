SELECT order_item_id, amount, quantity, line_total FROM lines
