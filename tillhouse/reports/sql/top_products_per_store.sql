WITH sales AS (
    SELECT store_id, product_id, sum(quantity)::BIGINT AS units,
           round(coalesce(sum(line_total), 0), 2) AS revenue
    FROM lines JOIN order_rows USING (order_id)
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id))::INT
       AS position,
       product_id, units, revenue
FROM sales
QUALIFY position <= 10
