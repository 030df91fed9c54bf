-- Live work orders with a catalogued service on a live job whose stage is set and not the lost stage.
SELECT w.id AS work_order_id, w.job_id, w.service_id, s.service_categories_id AS category
FROM work_orders w
JOIN services s ON s.id = w.service_id
JOIN jobs j ON j.id = w.job_id
WHERE w.deleted_at IS NULL AND j.deleted_at IS NULL
  AND j.project_stage_id IS NOT NULL AND j.project_stage_id <> 10
