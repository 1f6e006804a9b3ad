SELECT id, quantity, trunc(quantity)::BIGINT AS units FROM raw_items
