SELECT * FROM kiosk_items
