-- Standardized business names of violators.
SELECT ticket_id, business_name,
       upper(regexp_replace(replace(regexp_replace(business_name, '^\s+|\s+$', '', 'g'), ',', ''), '\.+$', '')) AS org_name
FROM tickets WHERE business_name IS NOT NULL
