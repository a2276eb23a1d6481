-- Cleaned ticket parcel numbers and the number of parcel-roll rows carrying each.
WITH c AS (
  SELECT upper(regexp_replace(parcel_no, '[\s\-]', '', 'g')) AS s, parcel_no, ticket_id FROM tickets
), t AS (
  SELECT ticket_id, parcel_no,
         CASE WHEN s2 LIKE '%.%' THEN s2 ELSE s2 || '.' END AS parcel_clean
  FROM (SELECT *, CASE WHEN s LIKE '%.0' THEN left(s, length(s) - 1) ELSE s END AS s2 FROM c)
), p0 AS (
  SELECT upper(regexp_replace(parcel_no, '[\s\-]', '', 'g')) AS s FROM parcels WHERE parcel_no IS NOT NULL
), p AS (
  SELECT CASE WHEN s2 LIKE '%.%' THEN s2 ELSE s2 || '.' END AS parcel_clean, count(*) AS n
  FROM (SELECT CASE WHEN s LIKE '%.0' THEN left(s, length(s) - 1) ELSE s END AS s2 FROM p0) GROUP BY 1
)
SELECT t.ticket_id, t.parcel_no, t.parcel_clean, coalesce(p.n, 0) AS match_count
FROM t LEFT JOIN p ON p.parcel_clean = t.parcel_clean
