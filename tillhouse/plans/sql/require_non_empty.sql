SELECT feed_id, count(*) AS line_count
FROM ticket_feed
WHERE regexp_matches(line_text, '[^\t-\r\x85\p{Z}]')
GROUP BY feed_id
