SELECT * FROM ticket_feed WHERE regexp_matches(line_text, '[^\t-\r\x85\p{Z}]')
