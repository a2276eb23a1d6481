-- Each place name followed through the ordered street-address rules to its final replacement.
WITH RECURSIVE r AS (
  SELECT DISTINCT rule_order, match_value, street_address FROM address_rules
  WHERE rule_set = 'place' AND street_address IS NOT NULL
), walk(match_value, v, o) AS (
  SELECT DISTINCT match_value, match_value, -1 FROM r
  UNION ALL
  SELECT w.match_value, n.street_address, n.rule_order
  FROM walk w JOIN r n ON n.match_value = w.v AND n.rule_order > w.o
  WHERE n.rule_order = (SELECT min(r2.rule_order) FROM r r2 WHERE r2.match_value = w.v AND r2.rule_order > w.o)
)
SELECT match_value, arg_max(v, o) AS resolved FROM walk GROUP BY match_value
