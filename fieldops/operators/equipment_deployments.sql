-- Distinct trucks per active task, summed per job, surface work (category 1).
WITH q AS (
  SELECT w.job_id, m.task_id, m.fleet_id
  FROM task_material m
  JOIN tasks t ON t.id = m.task_id
  JOIN work_orders w ON w.id = t.work_order_id
  JOIN services s ON s.id = w.service_id
  JOIN jobs j ON j.id = w.job_id
  WHERE m.deleted_at IS NULL AND m.actual IS NOT NULL
    AND t.task_status_id IS NOT NULL AND t.task_status_id <> 8
    AND w.deleted_at IS NULL AND s.service_categories_id IN (1)
    AND j.deleted_at IS NULL AND j.project_stage_id IS NOT NULL AND j.project_stage_id <> 10),
per_task AS (SELECT job_id, task_id, count(DISTINCT fleet_id) AS d FROM q GROUP BY job_id, task_id)
SELECT job_id, sum(d)::BIGINT AS deployments FROM per_task GROUP BY job_id
