-- City, state and zip of the violator's mailing line 'CITY, ST 12345'.
SELECT ticket_id,
       CASE WHEN strpos(mailing_city_line, ',') > 0 THEN substr(mailing_city_line, 1, strpos(mailing_city_line, ',') - 1) END AS city,
       CASE WHEN strpos(mailing_city_line, ',') > 0 THEN substr(mailing_city_line, strpos(mailing_city_line, ',') + 2, 2) END AS state,
       CASE WHEN length(mailing_city_line) <= 5 THEN mailing_city_line ELSE right(mailing_city_line, 5) END AS zip
FROM tickets
