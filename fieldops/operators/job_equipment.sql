-- Truck deployments and distinct trucks per job, surface and repair groups.
WITH q AS (
  SELECT w.job_id, CASE WHEN s.service_categories_id = 1 THEN 'surface' ELSE 'repair' END AS category_group,
         m.task_id, m.fleet_id
  FROM task_material m
  JOIN tasks t ON t.id = m.task_id
  JOIN work_orders w ON w.id = t.work_order_id
  JOIN services s ON s.id = w.service_id
  JOIN jobs j ON j.id = w.job_id
  WHERE m.deleted_at IS NULL AND m.actual IS NOT NULL
    AND t.task_status_id IS NOT NULL AND t.task_status_id <> 8
    AND w.deleted_at IS NULL AND s.service_categories_id IN (1, 2, 3)
    AND j.deleted_at IS NULL AND j.project_stage_id IS NOT NULL AND j.project_stage_id <> 10),
per_task AS (SELECT job_id, category_group, task_id, count(DISTINCT fleet_id) AS d
             FROM q GROUP BY ALL),
dep AS (SELECT job_id, category_group, sum(d)::BIGINT AS deployments FROM per_task GROUP BY ALL),
dis AS (SELECT job_id, category_group, count(DISTINCT fleet_id)::BIGINT AS distinct_trucks
        FROM q GROUP BY ALL)
SELECT dep.job_id, dep.category_group, deployments, distinct_trucks
FROM dep JOIN dis USING (job_id, category_group)
