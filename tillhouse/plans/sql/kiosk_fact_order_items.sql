SELECT *, 1::BIGINT AS quantity, price AS line_total FROM kiosk_lines
