-- Unmasked current incidents since March 2025 with the ranked offender-relationship class, deduplicated.
WITH s AS (
  SELECT *, regexp_replace(regexp_replace(relation_codes, ',[1-9]', ',', 'g'), '^1', '') AS rel
  FROM crime_reports
  WHERE snapshot = 2 AND try_strptime(incident_date, '%m/%d/%Y') >= TIMESTAMP '2025-03-01'
)
SELECT DISTINCT crime_id, report_number, address, incident_date, incident_time, offense_description, state_offense_code,
       x100 / 100.0 AS x, y100 / 100.0 AS y,
       CASE WHEN len([c FOR c IN ['01','02','13','33','34','24','26','32'] IF strpos(rel, c) > 0]) > 0 THEN 'IPV'
            WHEN len([c FOR c IN ['05','10','25','07','04','11','03','09','06','08','12','20'] IF strpos(rel, c) > 0]) > 0 THEN 'DV'
            WHEN len([c FOR c IN ['23','21','22','28','29','30','18','98','99','31'] IF strpos(rel, c) > 0]) > 0 THEN 'OTH'
            ELSE relation_codes END AS ranked_relationship
FROM s
