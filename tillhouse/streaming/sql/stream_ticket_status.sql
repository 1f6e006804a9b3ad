SELECT id AS ticket_id, status AS ticket_status, order_id,
       min(loaded_at) OVER ticket AS first_loaded_at, loaded_at AS last_loaded_at,
       count(*) OVER ticket AS record_count
FROM raw_tickets
WHERE id IS NOT NULL
WINDOW ticket AS (PARTITION BY id)
QUALIFY row_number() OVER (
    ticket ORDER BY loaded_at DESC, status DESC NULLS LAST, order_id DESC NULLS LAST) = 1
