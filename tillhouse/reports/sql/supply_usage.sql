WITH placed AS (
    SELECT order_id, min(store_id) AS store_id,
           date_trunc('week', min(order_date))::DATE AS week_start
    FROM order_rows GROUP BY order_id
), recipes AS (
    SELECT DISTINCT product_id, id AS supply_id
    FROM raw_supplies WHERE perishable AND id IS NOT NULL
)
SELECT store_id, week_start, supply_id, sum(trunc(quantity))::BIGINT AS units_used
FROM raw_items JOIN placed USING (order_id) JOIN recipes USING (product_id)
WHERE store_id IS NOT NULL AND week_start IS NOT NULL
GROUP BY ALL
