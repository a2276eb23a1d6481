-- Sales, violations and case actions of every parcel as one dated event table.
WITH clean_t AS (
  SELECT issued_at AS ts, violation_description AS description,
         CASE WHEN s2 LIKE '%.%' THEN s2 ELSE s2 || '.' END AS parcel_no
  FROM (SELECT *, CASE WHEN s LIKE '%.0' THEN left(s, length(s) - 1) ELSE s END AS s2
        FROM (SELECT *, upper(regexp_replace(parcel_no, '[\s\-]', '', 'g')) AS s FROM tickets))
), clean_a AS (
  SELECT created_at AS ts, regexp_replace(description, '\s+$', '') AS description,
         CASE WHEN s2 LIKE '%.%' THEN s2 ELSE s2 || '.' END AS parcel_no
  FROM (SELECT *, CASE WHEN s LIKE '%.0' THEN left(s, length(s) - 1) ELSE s END AS s2
        FROM (SELECT *, upper(regexp_replace(parcel_dirty, '[\s\-]', '', 'g')) AS s FROM case_actions
              WHERE action_id IS NOT NULL))
), ev AS (
  SELECT 'sale' AS event_type, last_sale_date AS ts, 'Sold for ' || coalesce(CAST(last_sale_price AS VARCHAR), '') AS description,
         parcel_no FROM parcels
  UNION ALL SELECT 'violation', ts, description, parcel_no FROM clean_t
  UNION ALL SELECT 'case action', ts, description, parcel_no FROM clean_a
)
SELECT event_type, CAST(ts AS DATE) AS event_date, description, parcel_no FROM ev
WHERE parcel_no IS NOT NULL AND ts IS NOT NULL
