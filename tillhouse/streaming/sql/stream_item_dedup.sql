SELECT DISTINCT * REPLACE (if(amount::TEXT = 'nan', NULL, amount) AS amount) FROM raw_items
