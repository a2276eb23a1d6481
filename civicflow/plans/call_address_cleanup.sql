-- Call addresses without trailing municipality codes or apartment tails, white space collapsed.
SELECT incident_id, incident_address,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(incident_address, '^\s+|\s+$', '', 'g'), '\sALDN$', ''), '^\s+|\s+$', '', 'g'), '\sBRKF$', ''), '^\s+|\s+$', '', 'g'), '\sCLVR$', ''), '^\s+|\s+$', '', 'g'), '\sDSTN$', ''), '^\s+|\s+$', '', 'g'), '\sEVRT$', ''), '^\s+|\s+$', '', 'g'), '\sFRMD$', ''), '^\s+|\s+$', '', 'g'), '(^|[^A-Za-z0-9])APT[\s#][\s#A-Za-z0-9]*$', '\1'), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') AS cleaned_address
FROM cad_calls
