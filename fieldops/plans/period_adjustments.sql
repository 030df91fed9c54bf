-- Labor and material by month of work and month of posting or deletion.
WITH scope AS (
  SELECT t.id AS task_id, date_trunc('month', t.date)::DATE AS work_month,
         j.project_stage_id IN (SELECT id FROM project_stages) AS stage_known
  FROM tasks t JOIN work_orders w ON w.id = t.work_order_id JOIN services s ON s.id = w.service_id
  JOIN jobs j ON j.id = w.job_id
  WHERE w.deleted_at IS NULL AND j.deleted_at IS NULL AND j.project_stage_id <> 10),
recorded AS (
  SELECT s.work_month, c.created_at, c.deleted_at, coalesce(sign(m) * ((abs(m) + 3) // 6) / 10.0, 0) AS hours, 0 AS material
  FROM (SELECT *, date_diff('minute', date_trunc('minute', "in"), date_trunc('minute', "out")) AS m FROM timeclock) c JOIN scope s USING (task_id) WHERE s.stage_known
  UNION ALL
  SELECT s.work_month, m.created_at, m.deleted_at, 0, coalesce(m.actual, 0) FROM task_material m JOIN scope s USING (task_id)),
posted AS (
  SELECT work_month, date_trunc('month', created_at)::DATE AS posted_month, hours AS hours_added, 0 AS hours_removed,
         material AS material_added, 0 AS material_removed FROM recorded
  UNION ALL
  SELECT work_month, date_trunc('month', deleted_at)::DATE, 0, hours, 0, material FROM recorded WHERE deleted_at IS NOT NULL)
SELECT work_month, posted_month, coalesce(posted_month > work_month, false) AS late, sum(hours_added) AS hours_added,
       sum(hours_removed) AS hours_removed, sum(material_added) AS material_added, sum(material_removed) AS material_removed
FROM posted GROUP BY ALL
