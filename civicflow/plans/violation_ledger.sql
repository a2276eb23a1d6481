-- Published blight violation ledger: one row per non-void ticket.
WITH pay AS (
  SELECT ticket_id,
         CAST(sum(CASE WHEN action = 1 AND is_void <> 1 THEN amount END) AS DECIMAL(18,2)) AS paid,
         coalesce(bool_or(kind = 2), false) AS settled,
         max(CASE WHEN kind <> 5 THEN paid_at END) AS payment_date,
         count(*) AS n
  FROM ticket_payments GROUP BY ticket_id
), first_pay AS (
  SELECT ticket_id, admin_fee AS p_admin, state_fee AS p_state
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY payment_id) AS rn FROM ticket_payments)
  WHERE rn = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY entered_at DESC NULLS FIRST, ruling_id DESC) AS rn
  FROM ticket_rulings WHERE set_aside IS NULL OR set_aside <> 1
), rul AS (
  SELECT r.ticket_id,
         CASE WHEN r.set_aside IS NOT NULL AND CAST(r.set_aside AS VARCHAR) <> 'nan' THEN 'PENDING'
              ELSE concat_ws(' ', r.responsibility, 'by', r.disposition) END AS disposition
  FROM ranked r WHERE rn = 1
), col AS (
  SELECT ticket_id, bool_or(collection_flag IS NOT NULL AND CAST(collection_flag AS VARCHAR) <> 'nan') AS c
  FROM ticket_rulings GROUP BY ticket_id
), base AS (
  SELECT t.ticket_id, t.ticket_number, t.street_number, t.street_name,
         coalesce(list_max(t.reschedule_dates), t.court_date) AS hearing_date,
         CAST((SELECT sum(s.cost) FROM (SELECT unnest(t.service_costs) AS s) WHERE s.service_type = 6) AS DECIMAL(18,2)) AS cleanup,
         CASE WHEN t.new_fine_amount > 0 THEN t.new_fine_amount ELSE t.fine_amount END AS fine,
         CASE WHEN p.n > 0 THEN fp.p_admin ELSE t.admin_fee END AS admin,
         CASE WHEN p.n > 0 THEN fp.p_state ELSE t.state_fee END AS state,
         t.late_fee, t.discount_amount,
         coalesce(p.settled, false) AS settled, p.paid, p.payment_date,
         rul.disposition, CASE WHEN col.c THEN 'In collections' END AS collection_status
  FROM tickets t
  LEFT JOIN pay p ON p.ticket_id = t.ticket_id
  LEFT JOIN first_pay fp ON fp.ticket_id = t.ticket_id
  LEFT JOIN rul ON rul.ticket_id = t.ticket_id
  LEFT JOIN col ON col.ticket_id = t.ticket_id
  WHERE t.is_void = 0
), s1 AS (
  SELECT *, CAST(coalesce(fine, 0) + coalesce(admin, 0) + coalesce(state, 0) + coalesce(late_fee, 0)
            + coalesce(cleanup, 0) - coalesce(discount_amount, 0) AS DECIMAL(18,2)) AS judgment
  FROM base
), s2 AS (
  SELECT * REPLACE (CASE WHEN settled THEN judgment ELSE paid END AS paid) FROM s1
), s3 AS (
  SELECT *, CAST(judgment - coalesce(paid, 0) AS DECIMAL(18,2)) AS balance,
         coalesce(disposition LIKE 'Not resp%', false) AS nr,
         coalesce(disposition LIKE 'Not responsible%' OR disposition LIKE 'Responsible (Fine Waived)%', false) AS nd
  FROM s2
), s4 AS (
  SELECT ticket_id, ticket_number, street_number, street_name, hearing_date, fine, settled, payment_date,
         disposition, collection_status, nd,
         CASE WHEN nr THEN 0 ELSE paid END AS paid,
         CASE WHEN nr THEN 0 ELSE judgment END AS judgment,
         CASE WHEN nr THEN 0 ELSE admin END AS admin,
         CASE WHEN nr THEN 0 ELSE state END AS state,
         CASE WHEN nr THEN 0 ELSE balance END AS balance
  FROM s3
), s5 AS (
  SELECT *,
         CASE WHEN nd THEN 'NO PAYMENT DUE' WHEN paid = 0 THEN 'NO PAYMENT APPLIED'
              WHEN paid > 0 AND balance > 0 THEN 'PARTIAL PAYMENT APPLIED'
              WHEN settled THEN 'PAID IN FULL' END AS payment_status,
         CASE WHEN nd THEN 0 ELSE balance END AS balance2
  FROM s4
)
SELECT ticket_id, ticket_number, hearing_date,
       CAST(fine AS DECIMAL(18,2)) AS fine_amount,
       CAST(admin AS DECIMAL(18,2)) AS admin_fee,
       CAST(state AS DECIMAL(18,2)) AS state_fee,
       CAST(CASE WHEN hearing_date > TIMESTAMP '2026-07-01 00:00:00' THEN 0 ELSE judgment END AS DECIMAL(18,2)) AS judgment_amount,
       CAST(paid AS DECIMAL(18,2)) AS payment_amount,
       CAST(CASE WHEN hearing_date > TIMESTAMP '2026-07-01 00:00:00' THEN 0 ELSE balance2 END AS DECIMAL(18,2)) AS balance_due,
       payment_date, disposition, payment_status, collection_status,
       concat_ws(' ', street_number, street_name) AS violation_address
FROM s5
