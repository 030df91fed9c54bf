-- Every work order, deleted ones included, with its status name and service abbreviation.
SELECT w.id, st.name AS status_name, s.abbreviation AS service_abbrev, w.created_at, w.updated_at, w.deleted_at
FROM work_orders w
LEFT JOIN work_order_statuses st ON st.id = w.work_order_status_id
LEFT JOIN services s ON s.id = w.service_id
