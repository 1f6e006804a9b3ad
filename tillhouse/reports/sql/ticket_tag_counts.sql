SELECT lower(trim(written, ' ')) AS tag, priority,
       count(DISTINCT id) AS distinct_tickets, count(DISTINCT order_id) AS distinct_orders
FROM (SELECT id, order_id, meta.priority, unnest(tags) AS written FROM raw_tickets)
WHERE id IS NOT NULL AND trim(written, ' ') <> ''
GROUP BY ALL
