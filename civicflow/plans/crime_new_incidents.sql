-- Current-snapshot incidents whose id the previous snapshot lacks.
SELECT crime_id, report_number, address, reported_at FROM crime_reports c
WHERE snapshot = 2 AND crime_id NOT IN (SELECT crime_id FROM crime_reports WHERE snapshot = 1)
