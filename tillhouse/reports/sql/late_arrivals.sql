SELECT loaded_at::DATE AS load_day, count(*) AS row_count, count(*) - count(delay) AS undated_count,
       count(*) FILTER (delay > 3600) AS over_hour_count,
       count(*) FILTER (delay > 86400) AS over_day_count,
       floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT loaded_at, (epoch_us(loaded_at) - epoch_us(order_date)) / 1e6 AS delay FROM order_rows)
GROUP BY load_day
