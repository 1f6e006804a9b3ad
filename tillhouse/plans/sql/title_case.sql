SELECT id, last_name,
       array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
           last_name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')], '') AS titled
FROM raw_customers
