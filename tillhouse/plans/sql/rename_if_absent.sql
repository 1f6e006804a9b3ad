SELECT id AS customer_id, * EXCLUDE (id) FROM raw_customers
