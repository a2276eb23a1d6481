-- Place names in cleaned call addresses replaced by street addresses, then by approved public names (flagged).
WITH RECURSIVE street_r AS (
  SELECT DISTINCT rule_order, match_value, street_address AS repl FROM address_rules
  WHERE rule_set = 'place' AND street_address IS NOT NULL
), street_w(match_value, v, o) AS (
  SELECT DISTINCT match_value, match_value, -1 FROM street_r
  UNION ALL
  SELECT w.match_value, n.repl, n.rule_order
  FROM street_w w JOIN street_r n ON n.match_value = w.v AND n.rule_order > w.o
  WHERE n.rule_order = (SELECT min(r2.rule_order) FROM street_r r2 WHERE r2.match_value = w.v AND r2.rule_order > w.o)
), street AS (SELECT match_value, arg_max(v, o) AS resolved FROM street_w GROUP BY match_value), public_r AS (
  SELECT DISTINCT rule_order, match_value, public_name AS repl FROM address_rules
  WHERE rule_set = 'place' AND public_name IS NOT NULL
), public_w(match_value, v, o) AS (
  SELECT DISTINCT match_value, match_value, -1 FROM public_r
  UNION ALL
  SELECT w.match_value, n.repl, n.rule_order
  FROM public_w w JOIN public_r n ON n.match_value = w.v AND n.rule_order > w.o
  WHERE n.rule_order = (SELECT min(r2.rule_order) FROM public_r r2 WHERE r2.match_value = w.v AND r2.rule_order > w.o)
), public AS (SELECT match_value, arg_max(v, o) AS resolved FROM public_w GROUP BY match_value),
cleaned AS (
  SELECT incident_id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(incident_address, '^\s+|\s+$', '', 'g'), '\sALDN$', ''), '^\s+|\s+$', '', 'g'), '\sBRKF$', ''), '^\s+|\s+$', '', 'g'), '\sCLVR$', ''), '^\s+|\s+$', '', 'g'), '\sDSTN$', ''), '^\s+|\s+$', '', 'g'), '\sEVRT$', ''), '^\s+|\s+$', '', 'g'), '\sFRMD$', ''), '^\s+|\s+$', '', 'g'), '(^|[^A-Za-z0-9])APT[\s#][\s#A-Za-z0-9]*$', '\1'), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') AS v0 FROM cad_calls
), step1 AS (
  SELECT c.incident_id, CASE WHEN s.match_value IS NOT NULL THEN s.resolved ELSE c.v0 END AS v1
  FROM cleaned c LEFT JOIN street s ON s.match_value = c.v0
)
SELECT t.incident_id, CASE WHEN p.match_value IS NOT NULL THEN p.resolved ELSE t.v1 END AS address,
       p.match_value IS NOT NULL AS is_anon
FROM step1 t LEFT JOIN public p ON p.match_value = t.v1
