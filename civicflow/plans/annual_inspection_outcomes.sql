-- Annual-inspection cases with their latest certificate date and latest inspection result.
WITH a AS (SELECT * FROM case_actions WHERE case_type = 'ANNUAL INSPECTION'),
cert AS (
  SELECT case_no, done_at, row_number() OVER (PARTITION BY case_no ORDER BY done_at DESC NULLS FIRST, action_id DESC) AS rn
  FROM a WHERE menu = 'CERT' AND code = 'CC'
), insp AS (
  SELECT case_no, done_at, outcome,
         row_number() OVER (PARTITION BY case_no ORDER BY done_at DESC NULLS FIRST, action_id DESC) AS rn
  FROM a WHERE menu = 'INSP' AND code = 'AI'
), pn AS (
  SELECT case_no, max(CASE WHEN s2 LIKE '%.%' THEN s2 ELSE s2 || '.' END) AS parcel_no
  FROM (SELECT case_no, CASE WHEN s LIKE '%.0' THEN left(s, length(s) - 1) ELSE s END AS s2
        FROM (SELECT case_no, upper(regexp_replace(parcel_dirty, '[\s\-]', '', 'g')) AS s FROM a))
  GROUP BY case_no
)
SELECT pn.case_no, pn.parcel_no, cert.done_at AS cert_compliance_date, insp.outcome AS last_result,
       insp.done_at AS last_result_date
FROM pn LEFT JOIN cert ON cert.case_no = pn.case_no AND cert.rn = 1
LEFT JOIN insp ON insp.case_no = pn.case_no AND insp.rn = 1
