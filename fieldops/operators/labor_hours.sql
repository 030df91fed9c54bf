-- Crew hours per in-scope work order; each punch rounded to a tenth (half away from zero) before summing.
WITH p AS (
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
GROUP BY w.job_id, w.id
