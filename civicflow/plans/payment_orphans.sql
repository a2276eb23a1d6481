-- Payments whose ticket is missing from the ticket table.
SELECT payment_id, ticket_id FROM ticket_payments p
WHERE ticket_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tickets t WHERE t.ticket_id = p.ticket_id)
