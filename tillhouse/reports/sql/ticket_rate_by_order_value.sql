WITH ranked AS (
    SELECT round(order_total, 2) AS total, ticket_count,
           1 + 10 * (rank() OVER (ORDER BY round(order_total, 2)) - 1) // count(*) OVER () AS decile
    FROM measured_orders
)
SELECT decile::INT AS decile, count(*) AS order_count,
       min(total) AS min_total, max(total) AS max_total,
       count(*) FILTER (ticket_count > 0) AS ticketed_orders, avg(ticket_count) AS avg_tickets
FROM ranked
GROUP BY decile
