-- Case parcel numbers, cleaned, that match no cleaned parcel number.
WITH clean AS (
  SELECT case_no, CASE WHEN s2 LIKE '%.%' THEN s2 ELSE s2 || '.' END AS parcel_clean
  FROM (SELECT case_no, CASE WHEN s LIKE '%.0' THEN left(s, length(s) - 1) ELSE s END AS s2
        FROM (SELECT case_no, upper(regexp_replace(parcel_dirty, '[\s\-]', '', 'g')) AS s FROM case_actions))
), known AS (
  SELECT CASE WHEN s2 LIKE '%.%' THEN s2 ELSE s2 || '.' END AS k
  FROM (SELECT CASE WHEN s LIKE '%.0' THEN left(s, length(s) - 1) ELSE s END AS s2
        FROM (SELECT upper(regexp_replace(parcel_no, '[\s\-]', '', 'g')) AS s FROM parcels WHERE parcel_no IS NOT NULL))
)
SELECT DISTINCT case_no, parcel_clean FROM clean
WHERE parcel_clean IS NOT NULL AND parcel_clean NOT IN (SELECT k FROM known)
