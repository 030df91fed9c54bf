-- Specification rows whose text is not one well-formed JSON value.
SELECT id, work_order_id, fields FROM work_order_services_json
WHERE fields IS NOT NULL AND NOT json_valid(fields)
