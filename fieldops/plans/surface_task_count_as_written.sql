-- Surface task count per job as printed: the job-and-service count repeated per base row.
WITH scope AS (
  SELECT w.id AS work_order_id, w.job_id, w.service_id, w.work_order_status_id,
         s.service_categories_id AS category,
         CASE s.service_categories_id WHEN 1 THEN 'surface' WHEN 2 THEN 'repair' WHEN 3 THEN 'repair'
                                      WHEN 5 THEN 'support' WHEN 4 THEN 'subcontracted' END AS category_group
  FROM work_orders w
  JOIN services s ON s.id = w.service_id
  JOIN jobs j ON j.id = w.job_id
  WHERE w.deleted_at IS NULL AND j.deleted_at IS NULL
    AND j.project_stage_id IS NOT NULL AND j.project_stage_id <> 10),
base AS (
  SELECT s.job_id, s.work_order_id, s.service_id, sp.id AS spec_id
  FROM scope s LEFT JOIN work_order_services_json sp ON sp.work_order_id = s.work_order_id
  WHERE s.category = 1),
tc AS (SELECT w.job_id, w.service_id, NULL::BIGINT AS work_order_id,
       count(DISTINCT CASE WHEN t.task_status_id IS NOT NULL AND t.task_status_id <> 8 THEN t.id END)::BIGINT
         AS task_count
FROM tasks t
JOIN work_orders w ON w.id = t.work_order_id
JOIN services s ON s.id = w.service_id
JOIN jobs j ON j.id = w.job_id
WHERE w.deleted_at IS NULL AND s.service_categories_id IN (1)
  AND j.deleted_at IS NULL AND j.project_stage_id IS NOT NULL AND j.project_stage_id <> 10
GROUP BY w.job_id, w.service_id)
SELECT b.job_id, sum(coalesce(tc.task_count, 0))::BIGINT AS task_count
FROM base b LEFT JOIN tc ON tc.job_id = b.job_id AND tc.service_id = b.service_id
GROUP BY b.job_id
