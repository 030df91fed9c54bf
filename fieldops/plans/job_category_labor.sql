-- Labor hours per job and category group, each work order once.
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
lh AS (WITH p AS (
  SELECT c.task_id,
         CASE WHEN c."in" IS NULL OR c."out" IS NULL THEN 0
              ELSE sign(m) * ((abs(m) + 3) // 6) END AS tenths
  FROM (SELECT *, date_diff('minute', date_trunc('minute', "in"), date_trunc('minute', "out")) AS m
        FROM timeclock) c
  WHERE c.deleted_at IS NULL)
SELECT w.job_id, w.id AS work_order_id, sum(p.tenths) / 10.0 AS labor_hours
FROM p
JOIN tasks t ON t.id = p.task_id
JOIN work_orders w ON w.id = t.work_order_id
JOIN services s ON s.id = w.service_id
JOIN jobs j ON j.id = w.job_id
JOIN project_stages ps ON ps.id = j.project_stage_id
WHERE w.deleted_at IS NULL AND j.deleted_at IS NULL AND j.project_stage_id <> 10
GROUP BY w.job_id, w.id)
SELECT s.job_id, s.category_group, sum(lh.labor_hours) AS labor_hours
FROM lh JOIN scope s ON s.work_order_id = lh.work_order_id
WHERE s.category_group IN ('surface', 'repair', 'support')
GROUP BY s.job_id, s.category_group
