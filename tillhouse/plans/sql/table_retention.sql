WITH rebuilds(versions_back, arrived_by) AS (
    VALUES (0, TIMESTAMP 'infinity'), (1, TIMESTAMP '2025-03-01')
), figures AS (
    SELECT versions_back,
           (SELECT count(*) FROM order_rows WHERE loaded_at < arrived_by) AS row_count,
           (SELECT coalesce(sum(line_total), 0) FROM order_rows o JOIN lines l USING (order_id)
            WHERE greatest(o.loaded_at, l.loaded_at) < arrived_by) AS value_sum,
           (SELECT count(ticket_id) FROM order_rows o JOIN ticket_rows t USING (order_id)
            WHERE greatest(o.loaded_at, t.loaded_at) < arrived_by) AS ticket_sum
    FROM rebuilds
)
SELECT 'gold_avg_order_value' AS table_name, versions_back, row_count, value_sum AS measure_sum
FROM figures
UNION ALL SELECT 'gold_tickets_per_order', versions_back, row_count, ticket_sum FROM figures
