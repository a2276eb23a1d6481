-- Null counts of the ticket fields declared required for publication.
SELECT 'ticket_id' AS "column", count(*) FILTER (WHERE ticket_id IS NULL) AS nulls FROM tickets
UNION ALL SELECT 'ticket_number', count(*) FILTER (WHERE ticket_number IS NULL) FROM tickets
UNION ALL SELECT 'issued_at', count(*) FILTER (WHERE issued_at IS NULL) FROM tickets
UNION ALL SELECT 'violation_code', count(*) FILTER (WHERE violation_code IS NULL) FROM tickets
UNION ALL SELECT 'fine_amount', count(*) FILTER (WHERE fine_amount IS NULL) FROM tickets
UNION ALL SELECT 'street_name', count(*) FILTER (WHERE street_name IS NULL) FROM tickets
