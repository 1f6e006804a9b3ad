SELECT CASE WHEN order_id IS NULL THEN 'no_order_id'
            WHEN copies IS NULL THEN 'unknown_order'
            WHEN copies = 1 THEN 'single_order'
            ELSE 'repeated_order' END AS bucket,
       count(*) AS line_count,
       coalesce(sum(line_total), 0) AS fact_value,
       coalesce(sum(line_total * copies), 0) AS mart_value
FROM lines LEFT JOIN (SELECT id, count(*) AS copies FROM raw_orders GROUP BY id) ON id = order_id
GROUP BY bucket
