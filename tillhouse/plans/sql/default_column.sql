SELECT *, 1::BIGINT AS quantity FROM kiosk_items
