WITH counted (table_name, id_text, row_count, distinct_rows) AS (
    SELECT 'raw_customers', id::VARCHAR, count(*), count(DISTINCT t)
    FROM raw_customers t GROUP BY id
    UNION ALL
    SELECT 'raw_orders', id::VARCHAR, count(*), count(DISTINCT t) FROM raw_orders t GROUP BY id
    UNION ALL
    SELECT 'raw_items', id::VARCHAR, count(*), count(DISTINCT t) FROM raw_items t GROUP BY id
    UNION ALL
    SELECT 'raw_products', id::VARCHAR, count(*), count(DISTINCT t) FROM raw_products t GROUP BY id
    UNION ALL
    SELECT 'raw_tickets', id, count(*), count(DISTINCT t) FROM raw_tickets t GROUP BY id
)
SELECT * FROM counted WHERE id_text IS NOT NULL AND row_count > 1
