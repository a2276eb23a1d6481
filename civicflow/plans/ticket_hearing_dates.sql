-- Hearing date (latest reschedule, else court date), hearing time label and clean-up cost per ticket.
SELECT
  ticket_id,
  coalesce(list_max(reschedule_dates), court_date) AS hearing_date,
  CASE WHEN court_time = 1 THEN '9:00 AM' WHEN court_time = 2 THEN '10:30 AM' WHEN court_time = 3 THEN '1:30 PM'
       WHEN court_time = 4 THEN '3:00 PM' WHEN court_time = 5 THEN '6:00 PM' END AS hearing_time,
  CAST((SELECT sum(s.cost) FROM (SELECT unnest(service_costs) AS s) WHERE s.service_type = 6) AS DECIMAL(18,2)) AS clean_up_cost
FROM tickets
