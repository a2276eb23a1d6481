-- Duration texts as two-place decimals and rounded whole values.
WITH c AS (
  SELECT incident_id,
         TRY_CAST(regexp_replace(replace(total_time, ',', ''), '^\$', '') AS DECIMAL(18,2)) AS total_time,
         TRY_CAST(regexp_replace(replace(travel_time, ',', ''), '^\$', '') AS DECIMAL(18,2)) AS travel_time
  FROM cad_calls
)
SELECT incident_id, total_time, CAST(round(total_time, 0) AS BIGINT) AS total_time_whole,
       travel_time, CAST(round(travel_time, 0) AS BIGINT) AS travel_time_whole
FROM c
