SELECT id AS ticket_id, order_id, created_at AS ticket_created_at, status AS ticket_status,
       channel AS ticket_channel, category, parent_id, closed_at, message, tags, meta, loaded_at
FROM raw_tickets
