WITH spans AS (
    SELECT opened::DATE AS opened, closed::DATE AS closed FROM ticket_lifetimes
), calendar AS (
    SELECT unnest(generate_series(min(opened), max(coalesce(closed, opened)), INTERVAL 1 DAY))::DATE
           AS backlog_day
    FROM spans
)
SELECT backlog_day,
       count(*) FILTER (opened = backlog_day) AS opened_count,
       count(*) FILTER (closed = backlog_day) AS closed_count,
       count(opened) FILTER (closed IS DISTINCT FROM backlog_day) AS open_at_end
FROM calendar
LEFT JOIN spans ON backlog_day BETWEEN opened AND coalesce(closed, 'infinity'::DATE)
GROUP BY backlog_day
