-- Latest date and outcome of each dangerous-building stage per case (undated counts latest).
WITH a AS (
  SELECT *, regexp_replace(description, '^\s+|\s+$', '', 'g') AS stage FROM case_actions
  WHERE case_type = 'DANGEROUS BUILDING'
), pick AS (
  SELECT case_no, stage, done_at, outcome,
         row_number() OVER (PARTITION BY case_no, stage ORDER BY done_at DESC NULLS FIRST, action_id DESC) AS rn
  FROM a
)
SELECT c.case_no,
       i.done_at AS inspection_date, i.outcome AS inspection_outcome,
       n.done_at AS notice_date,
       h.done_at AS hearing_date, h.outcome AS hearing_outcome,
       o.done_at AS order_date, o.outcome AS order_outcome,
       d.done_at AS demolition_date
FROM (SELECT DISTINCT case_no FROM a) c
LEFT JOIN pick i ON i.case_no = c.case_no AND i.stage = 'Inspection Performed' AND i.rn = 1
LEFT JOIN pick n ON n.case_no = c.case_no AND n.stage = 'Notice Sent' AND n.rn = 1
LEFT JOIN pick h ON h.case_no = c.case_no AND h.stage = 'Hearing Held' AND h.rn = 1
LEFT JOIN pick o ON o.case_no = c.case_no AND o.stage = 'Council Order' AND o.rn = 1
LEFT JOIN pick d ON d.case_no = c.case_no AND d.stage = 'Emergency Demolition Ordered' AND d.rn = 1
