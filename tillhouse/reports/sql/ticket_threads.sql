WITH RECURSIVE links AS (
    SELECT id AS ticket_id, min(parent_id) AS parent_id
    FROM raw_tickets WHERE id IS NOT NULL GROUP BY id
), descent (ticket_id, root_id, depth) AS (
    SELECT ticket_id, ticket_id, 0 FROM links
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT ticket_id FROM links)
    UNION ALL
    SELECT links.ticket_id, root_id, depth + 1
    FROM descent JOIN links ON parent_id = descent.ticket_id
)
SELECT ticket_id, root_id, depth,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM links LEFT JOIN descent USING (ticket_id)
