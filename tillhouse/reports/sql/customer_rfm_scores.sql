WITH spenders AS (
    SELECT customer_id, max(order_date)::DATE AS last_order_day, count(*) AS order_count,
           round(sum(order_total), 2) AS spend, count(*) OVER () AS n
    FROM measured_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY last_order_day) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INT AS spend_score
FROM spenders
