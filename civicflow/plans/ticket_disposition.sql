-- Disposition text from the newest ruling not set aside (undated counts newest) and collection status per ticket.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY entered_at DESC NULLS FIRST, ruling_id DESC) AS rn
  FROM ticket_rulings
  WHERE set_aside IS NULL OR set_aside <> 1
), newest AS (SELECT * FROM ranked WHERE rn = 1),
collected AS (
  SELECT ticket_id, bool_or(collection_flag IS NOT NULL AND CAST(collection_flag AS VARCHAR) <> 'nan') AS c
  FROM ticket_rulings GROUP BY ticket_id
)
SELECT
  t.ticket_id,
  CASE WHEN n.ticket_id IS NULL THEN NULL
       WHEN n.set_aside IS NOT NULL AND CAST(n.set_aside AS VARCHAR) <> 'nan' THEN 'PENDING'
       ELSE concat_ws(' ', n.responsibility, 'by', n.disposition) END AS disposition,
  CASE WHEN c.c THEN 'In collections' END AS collection_status
FROM tickets t
LEFT JOIN newest n ON n.ticket_id = t.ticket_id
LEFT JOIN collected c ON c.ticket_id = t.ticket_id
