SELECT order_id, count(*) AS line_count, order_total, max(loaded_at) AS last_loaded_at
FROM lines JOIN order_totals USING (order_id)
GROUP BY order_id, order_total
