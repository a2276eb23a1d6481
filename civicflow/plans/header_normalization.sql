-- Safe lower-case names of raw headers in the strict and light styles, with strict-name collisions flagged.
WITH h AS (
  SELECT DISTINCT calldescription AS header FROM cad_calls WHERE calldescription IS NOT NULL
  UNION SELECT DISTINCT violation_description FROM tickets WHERE violation_description IS NOT NULL
), n AS (
  SELECT header,
         lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(header, '[().?&''#]', '', 'g'),
               '[/\s]', '_', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g')) AS strict,
         lower(replace(regexp_replace(header, '[:#]', '', 'g'), ' ', '_')) AS light
  FROM h
)
SELECT header, strict, light, count(*) OVER (PARTITION BY strict) > 1 AS collides FROM n
