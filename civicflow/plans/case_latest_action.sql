-- Newest action of every building case (undated newest, ties to the greatest action id).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY case_no ORDER BY created_at DESC NULLS FIRST, action_id DESC) AS rn
  FROM case_actions WHERE action_id IS NOT NULL
)
SELECT c.case_no, r.action_id, regexp_replace(r.description, '\s+$', '') AS description, r.code, r.outcome, r.created_at
FROM (SELECT DISTINCT case_no FROM case_actions) c LEFT JOIN ranked r ON r.case_no = c.case_no AND r.rn = 1
