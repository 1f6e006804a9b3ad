SELECT channel, count(*) AS distinct_tickets, count(closed) AS closed_tickets,
       avg(hours_taken) AS avg_hours_to_close,
       count(*) FILTER (hours_taken <= sla_hours) AS met_count,
       count(*) FILTER (hours_taken > sla_hours) AS missed_count
FROM (SELECT *, (epoch_us(closed) - epoch_us(opened)) / 3600e6 AS hours_taken FROM ticket_lifetimes)
GROUP BY channel
