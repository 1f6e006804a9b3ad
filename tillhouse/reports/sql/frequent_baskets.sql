-- Each frequent set is extended by every greater product of the baskets that hold it.
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_id FROM raw_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), total AS (
    SELECT count(DISTINCT order_id) AS baskets FROM members
), occurrences (order_id, products) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM occurrences JOIN members USING (order_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id)
            >= (SELECT greatest(10, baskets / 1000) FROM total)
)
SELECT products, len(products)::INT AS set_size, count(*) AS basket_count,
       count(*) / (SELECT baskets FROM total) AS support
FROM occurrences
WHERE len(products) >= 2
GROUP BY products
