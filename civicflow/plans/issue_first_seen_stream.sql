-- Each service-request id with its earliest poll time and a status of that poll (the least when they differ).
WITH first AS (SELECT id, min(fetched_at) AS first_seen_at FROM service_issues GROUP BY id)
SELECT f.id, f.first_seen_at, min(s.status) AS first_status
FROM first f JOIN service_issues s ON s.id = f.id AND s.fetched_at = f.first_seen_at
GROUP BY f.id, f.first_seen_at
