-- Police-agency vehicle positions since March 2025, without the receipt time.
SELECT log_id, logged_at, unit_code, agency, vehicle_id, incident_id, status, geox, geoy, speed, heading, is_radio
FROM vehicle_log WHERE agency = 'PLC ' AND logged_at >= TIMESTAMP '2025-03-01'
