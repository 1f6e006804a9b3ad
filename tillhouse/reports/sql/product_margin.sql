WITH sales AS (
    SELECT product_id, sum(quantity)::BIGINT AS units, coalesce(sum(line_total), 0) AS revenue
    FROM lines WHERE product_id IS NOT NULL GROUP BY product_id
), costs AS (
    SELECT product_id, sum(cost) AS unit_cost
    FROM (SELECT DISTINCT * FROM raw_supplies) WHERE cost::TEXT <> 'nan' GROUP BY product_id
)
SELECT product_id, units, revenue, unit_cost, revenue - units * unit_cost AS margin
FROM sales LEFT JOIN costs USING (product_id)
