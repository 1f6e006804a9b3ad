SELECT id AS order_id, user_id AS customer_id,
       (SELECT count(*) FROM raw_items i WHERE i.order_id = o.id AND amount::TEXT <> 'nan')
       AS priced_items
FROM raw_orders o
