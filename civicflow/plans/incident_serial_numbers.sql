-- Current-snapshot rows numbered 1..n by crime id, report time and report number (nulls first).
SELECT row_number() OVER (ORDER BY crime_id NULLS FIRST, reported_at NULLS FIRST, report_number NULLS FIRST) AS uniq,
       crime_id, report_number, reported_at
FROM crime_reports WHERE snapshot = 2
