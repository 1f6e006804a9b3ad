-- The terms that all cross-checks share: valid times, conformed rows and per-order measures.
-- NaN is recognised by its text, since DuckDB drops isnan when Parquet statistics show none.
WITH time_texts AS (
    SELECT order_date AS time_text FROM raw_orders
    UNION SELECT created_at FROM raw_tickets
    UNION SELECT closed_at FROM raw_tickets
), moments AS (
    SELECT time_text,
           TRY_CAST(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
           - to_minutes(CASE WHEN regexp_matches(time_text, '[+-]\d\d:\d\d$')
                             THEN (time_text[-6] || '1')::INT
                                  * (time_text[-5:-4]::INT * 60 + time_text[-2:]::INT)
                             ELSE 0 END) AS moment
    FROM time_texts
    WHERE regexp_full_match(
        time_text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
), order_rows AS (
    SELECT id AS order_id, user_id AS customer_id, moment AS order_date,
           status, store_id, service_type, note, loaded_at
    FROM raw_orders LEFT JOIN moments ON time_text = raw_orders.order_date
), ticket_rows AS (
    SELECT id AS ticket_id, order_id, moment AS ticket_created_at, status AS ticket_status,
           channel AS ticket_channel, category, parent_id, closed_at, message, tags, meta, loaded_at
    FROM raw_tickets LEFT JOIN moments ON time_text = created_at
), lines AS (
    SELECT i.id AS order_item_id, order_id, product_id, trunc(i.quantity)::BIGINT AS quantity,
           if(i.amount::TEXT = 'nan', NULL, i.amount) AS amount, loaded_at,
           name, if(p.price::TEXT = 'nan', NULL, p.price) AS price, category,
           if(i.amount::TEXT = 'nan', NULL, i.amount) * trunc(i.quantity)::BIGINT AS line_total
    FROM raw_items i LEFT JOIN raw_products p ON product_id IS NOT DISTINCT FROM p.id
), kiosk_lines AS (
    SELECT order_item_id, order_id, i.sku AS product_id, i.name AS name_x, p.name AS name_y,
           if(p.price::TEXT = 'nan', NULL, p.price) AS price
    FROM kiosk_items i LEFT JOIN kiosk_products p ON i.sku IS NOT DISTINCT FROM p.sku
), order_totals AS (
    SELECT order_id, if(abs(sum(line_total)) > 1e-9, sum(line_total), 0) AS order_total
    FROM lines WHERE order_id IS NOT NULL GROUP BY order_id
), ticket_counts AS (
    SELECT order_id, count(id) AS ticket_count
    FROM raw_tickets WHERE order_id IS NOT NULL GROUP BY order_id
), measured_orders AS (
    SELECT order_rows.*,
           coalesce(order_total, 0) AS order_total, coalesce(ticket_count, 0) AS ticket_count
    FROM order_rows LEFT JOIN order_totals USING (order_id) LEFT JOIN ticket_counts USING (order_id)
), ticket_lifetimes AS (
    SELECT ticket_id, min(ticket_created_at) AS opened, max(moment) AS closed,
           min(lower(ticket_channel)) AS channel, min(meta.sla_hours) AS sla_hours
    FROM ticket_rows LEFT JOIN moments ON time_text = closed_at
    WHERE ticket_id IS NOT NULL
    GROUP BY ticket_id
    HAVING opened IS NOT NULL AND (closed IS NULL OR closed >= opened)
)
