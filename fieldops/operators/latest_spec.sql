-- Newest live specification row of each work order, all columns unchanged.
SELECT id, work_order_id, service_id, fields, created_at, updated_at, deleted_at
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY work_order_id ORDER BY updated_at DESC NULLS LAST, id DESC) AS rn FROM work_order_services_json WHERE deleted_at IS NULL) WHERE rn = 1)
