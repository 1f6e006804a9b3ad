SELECT * REPLACE (coalesce(if(amount::TEXT = 'nan', NULL, amount), 0) AS amount) FROM raw_items
