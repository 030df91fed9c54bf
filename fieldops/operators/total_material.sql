-- Unrounded sum of live material rows of any material (null actual as 0), per in-scope work order.
SELECT w.job_id, w.id AS work_order_id, sum(coalesce(m.actual, 0)) AS total_material
FROM task_material m
JOIN tasks t ON t.id = m.task_id
JOIN work_orders w ON w.id = t.work_order_id
JOIN services s ON s.id = w.service_id
JOIN jobs j ON j.id = w.job_id
WHERE m.deleted_at IS NULL AND w.deleted_at IS NULL AND j.deleted_at IS NULL
  AND j.project_stage_id IS NOT NULL AND j.project_stage_id <> 10
GROUP BY w.job_id, w.id
