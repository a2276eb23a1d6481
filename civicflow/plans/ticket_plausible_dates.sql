-- Tickets whose issue and court dates are null or strictly inside the plausible span.
SELECT ticket_id, issued_at, court_date FROM tickets
WHERE (issued_at IS NULL OR (issued_at > TIMESTAMP '2000-01-01' AND issued_at < TIMESTAMP '2028-01-01'))
  AND (court_date IS NULL OR (court_date > TIMESTAMP '2000-01-01' AND court_date < TIMESTAMP '2028-01-01'))
