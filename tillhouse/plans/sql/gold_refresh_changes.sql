WITH new_state AS (
    SELECT order_id, min(loaded_at) < '2025-03-01' AS existed,
           round(min(order_total), 2) AS new_total, min(ticket_count) AS new_ticket_count
    FROM measured_orders WHERE order_id IS NOT NULL GROUP BY order_id
), old_totals AS (
    SELECT order_id, round(sum(line_total), 2) AS total
    FROM lines WHERE loaded_at < '2025-03-01' GROUP BY order_id
), old_counts AS (
    SELECT order_id, count(id) AS tickets
    FROM raw_tickets WHERE loaded_at < '2025-03-01' GROUP BY order_id
)
SELECT order_id, if(existed, 'restated', 'added') AS change_type,
       if(existed, coalesce(total, 0), NULL) AS old_total, new_total,
       if(existed, coalesce(tickets, 0), NULL) AS old_ticket_count, new_ticket_count
FROM new_state LEFT JOIN old_totals USING (order_id) LEFT JOIN old_counts USING (order_id)
WHERE NOT existed OR old_total <> new_total OR old_ticket_count <> new_ticket_count
