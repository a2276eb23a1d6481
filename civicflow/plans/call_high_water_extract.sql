-- Rows landed from 2026 on that lie above the id mark of everything landed before.
SELECT * FROM cad_calls
WHERE extracted_at >= TIMESTAMP '2026-01-01'
  AND incident_id > coalesce((SELECT max(incident_id) FROM cad_calls WHERE extracted_at < TIMESTAMP '2026-01-01'), -9223372036854775808)
