SELECT * FROM ticket_rows
