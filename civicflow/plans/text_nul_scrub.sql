-- Landed dispatch calls with U+0000 removed from every text cell.
SELECT incident_id,
       replace(agency, chr(0), '') AS agency,
       replace(incident_address, chr(0), '') AS incident_address,
       replace(zip, chr(0), '') AS zip,
       replace(priority, chr(0), '') AS priority,
       replace(callcode, chr(0), '') AS callcode,
       replace(calldescription, chr(0), '') AS calldescription,
       replace(category, chr(0), '') AS category,
       replace(call_date, chr(0), '') AS call_date,
       replace(call_time, chr(0), '') AS call_time,
       replace(precinct_sca, chr(0), '') AS precinct_sca,
       replace(responding_unit, chr(0), '') AS responding_unit,
       replace(officer_initiated, chr(0), '') AS officer_initiated,
       replace(intake_time, chr(0), '') AS intake_time,
       replace(dispatch_time, chr(0), '') AS dispatch_time,
       replace(travel_time, chr(0), '') AS travel_time,
       replace(total_response_time, chr(0), '') AS total_response_time,
       replace(time_on_scene, chr(0), '') AS time_on_scene,
       replace(total_time, chr(0), '') AS total_time,
       geox,
       geoy,
       replace(notes, chr(0), '') AS notes,
       extracted_at
FROM cad_calls
