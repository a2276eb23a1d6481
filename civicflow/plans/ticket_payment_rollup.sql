-- Qualifying payment sum, full-settlement marker, last dated payment and payment count per ticket.
SELECT
  t.ticket_id,
  CAST(sum(CASE WHEN p.action = 1 AND p.is_void <> 1 THEN p.amount END) AS DECIMAL(18,2)) AS paid,
  coalesce(bool_or(p.kind = 2), false) AS settled,
  max(CASE WHEN p.kind <> 5 THEN p.paid_at END) AS payment_date,
  count(p.payment_id) AS payment_count
FROM tickets t LEFT JOIN ticket_payments p ON p.ticket_id = t.ticket_id
GROUP BY t.ticket_id
