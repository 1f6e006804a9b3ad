SELECT id AS customer_id,
       array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
           first_name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')], '') AS first_name,
       array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
           last_name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')], '') AS last_name,
       email, phone, loaded_at
FROM raw_customers
