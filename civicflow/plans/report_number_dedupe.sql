-- One current report per report number (the lowest crime id); rows without a number are kept.
SELECT crime_id, report_number, address, offense_description, reported_at FROM crime_reports c
WHERE snapshot = 2 AND (report_number IS NULL OR crime_id = (
  SELECT min(crime_id) FROM crime_reports d WHERE d.snapshot = 2 AND d.report_number = c.report_number))
