-- Poll rows with the request-type and reporter records flattened to plain columns.
SELECT id, fetched_at, status, updated_at,
       request_type.id AS request_type_id, request_type.title AS request_type_title,
       request_type.organization AS request_type_organization,
       reporter.id AS reporter_id, reporter.name AS reporter_name, reporter.email AS reporter_email
FROM service_issues
