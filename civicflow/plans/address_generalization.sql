-- Street addresses generalized to a hundred block, intersections to a corner.
WITH v AS (
  SELECT incident_id, incident_address, regexp_replace(incident_address, '^\s+|\s+$', '', 'g') AS value FROM cad_calls
), b AS (
  SELECT *, regexp_replace(CASE WHEN coalesce(regexp_extract(value, '[A-Za-z0-9\s/&''()*+,\-.@]+', 0), '') = ''
                                THEN value ELSE regexp_extract(value, '[A-Za-z0-9\s/&''()*+,\-.@]+', 0) END,
                           '^\s+|\s+$', '', 'g') AS body,
         regexp_extract(value, '^([0-9]+)', 1) AS digits
  FROM v
), p AS (
  SELECT *, regexp_split_to_array(body, '/|&|@| AND | AT ') AS parts, ltrim(digits, '0') AS sig FROM b
)
SELECT incident_id, incident_address,
  CASE WHEN value IS NULL THEN NULL
       WHEN len(parts) > 1 THEN regexp_replace('Corner of ' || regexp_replace(regexp_replace(parts[1], '^[0-9]+\s', ''),
                                '^\s+|\s+$', '', 'g') || ' and ' || parts[2], '^\s+|\s+$', '', 'g')
       WHEN digits <> '' THEN (CASE WHEN length(sig) <= 2 THEN '100' ELSE left(sig, length(sig) - 2) || '00' END)
                              || ' block of ' || regexp_replace(regexp_replace(body, '^[0-9]+', ''), '^\s+|\s+$', '', 'g')
  END AS generalized
FROM p
