-- Every landed vehicle ping once: agency without trailing blanks, NaN speed as null.
SELECT log_id, logged_at, unit_code, regexp_replace(agency, '\s+$', '') AS agency, vehicle_id, incident_id, status,
       geox, geoy, CASE WHEN CAST(speed AS VARCHAR) = 'nan' THEN NULL ELSE speed END AS speed, heading, is_radio,
       received_at
FROM vehicle_log
