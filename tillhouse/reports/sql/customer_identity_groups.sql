WITH RECURSIVE contacts AS (
    SELECT id, lower(trim(email, ' ')) AS contact FROM raw_customers WHERE contains(email, '@')
    UNION
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM raw_customers WHERE length(digits) >= 7
), links AS (
    SELECT DISTINCT a.id AS source, b.id AS target
    FROM contacts a JOIN contacts b USING (contact) WHERE a.id <> b.id
), reached (customer_id, other) AS (
    SELECT id, id FROM raw_customers WHERE id IS NOT NULL
    UNION
    SELECT customer_id, target FROM reached JOIN links ON source = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY customer_id
