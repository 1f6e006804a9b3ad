WITH exports AS (
    SELECT * FROM raw_customers WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, loaded_at
        ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 email DESC NULLS LAST, phone DESC NULLS LAST) = 1
), versions AS (
    SELECT * FROM exports
    QUALIFY [first_name, last_name, email, phone] IS DISTINCT FROM
            lag([first_name, last_name, email, phone]) OVER (PARTITION BY id ORDER BY loaded_at)
)
SELECT id AS customer_id, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at) AS valid_to,
       first_name, last_name, email, phone
FROM versions
