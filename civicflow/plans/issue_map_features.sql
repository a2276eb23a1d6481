-- Located, non-sensitive current service requests as map features (one per issue, from its latest poll;
-- remaining ties go to the greatest row).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC,
                                              try_strptime(updated_at, '%Y-%m-%dT%H:%M:%S%z') DESC NULLS LAST,
                                              status DESC NULLS LAST, request_type.title DESC NULLS LAST, description DESC NULLS LAST, address DESC NULLS LAST, lat DESC NULLS LAST, lng DESC NULLS LAST, created_at DESC NULLS LAST, acknowledged_at DESC NULLS LAST, closed_at DESC NULLS LAST, reopened_at DESC NULLS LAST, updated_at DESC NULLS LAST, report_method DESC NULLS LAST, priority_code DESC NULLS LAST, canonical_issue_id DESC NULLS LAST) AS rn
  FROM service_issues
)
SELECT id, request_type.title AS title, status, lng AS longitude, lat AS latitude, created_at
FROM ranked
WHERE rn = 1
  AND (request_type.title IS NULL OR request_type.title NOT IN ('Suspected Criminal Activity', 'Drug House Report',
                                                                 'Other Police Matter'))
  AND lat IS NOT NULL AND lng IS NOT NULL AND CAST(lat AS VARCHAR) <> 'nan' AND CAST(lng AS VARCHAR) <> 'nan'
