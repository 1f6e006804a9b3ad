SELECT id, if(amount::TEXT = 'nan', NULL, amount) AS unit_price FROM raw_items
