-- Active tasks per job and surface service (pairs whose work orders have any task).
SELECT w.job_id, w.service_id, NULL::BIGINT AS work_order_id,
       count(DISTINCT CASE WHEN t.task_status_id IS NOT NULL AND t.task_status_id <> 8 THEN t.id END)::BIGINT
         AS task_count
FROM tasks t
JOIN work_orders w ON w.id = t.work_order_id
JOIN services s ON s.id = w.service_id
JOIN jobs j ON j.id = w.job_id
WHERE w.deleted_at IS NULL AND s.service_categories_id IN (1)
  AND j.deleted_at IS NULL AND j.project_stage_id IS NOT NULL AND j.project_stage_id <> 10
GROUP BY w.job_id, w.service_id
