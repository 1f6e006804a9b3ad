SELECT * FROM raw_items
