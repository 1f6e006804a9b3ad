WITH daily AS (
    SELECT store_id, order_date::DATE AS order_day, count(*) AS n, sum(order_total) AS revenue
    FROM measured_orders GROUP BY ALL
), lookback AS (
    SELECT d.store_id, d.order_day, d.order_day - e.order_day < 28 AS is_recent, e.n, e.revenue
    FROM daily d
    JOIN daily e ON d.store_id = e.store_id AND d.order_day - e.order_day BETWEEN 0 AND 55
)
SELECT store_id, order_day,
       (sum(n) FILTER (is_recent))::BIGINT AS order_count_28d,
       sum(revenue) FILTER (is_recent) / sum(n) FILTER (is_recent) AS avg_order_value_28d,
       sum(revenue) FILTER (NOT is_recent) / sum(n) FILTER (NOT is_recent)
       AS previous_avg_order_value
FROM lookback
GROUP BY store_id, order_day
