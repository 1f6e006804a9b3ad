SELECT * FROM ticket_counts
