-- Hours, material and area per month of the task, region and service category.
WITH scope AS (
  SELECT t.id AS task_id, w.id AS work_order_id, date_trunc('month', t.date)::DATE AS month,
         CASE j.region_id WHEN 1 THEN 'HAU' WHEN 2 THEN 'HAA' WHEN 4 THEN 'HAU - SE'
                          WHEN 5 THEN 'HAU - TX' WHEN 3 THEN 'Unknown' ELSE 'Null' END AS region,
         s.service_categories_id AS category,
         j.project_stage_id IN (SELECT id FROM project_stages) AS stage_known
  FROM tasks t JOIN work_orders w ON w.id = t.work_order_id JOIN services s ON s.id = w.service_id
  JOIN jobs j ON j.id = w.job_id
  WHERE w.deleted_at IS NULL AND j.deleted_at IS NULL AND j.project_stage_id <> 10),
recorded AS (
  SELECT s.*, CASE WHEN c."in" IS NULL OR c."out" IS NULL THEN 0
                   ELSE sign(m) * ((abs(m) + 3) // 6) END AS tenths,
         0.0::DOUBLE AS material, 0.0::DOUBLE AS sq_ft, 0.0::DOUBLE AS gallons
  FROM (SELECT *, date_diff('minute', date_trunc('minute', "in"), date_trunc('minute', "out")) AS m
        FROM timeclock WHERE deleted_at IS NULL) c
  JOIN scope s USING (task_id) WHERE s.stage_known
  UNION ALL
  SELECT s.*, 0, coalesce(m.actual, 0), 0, 0 FROM task_material m JOIN scope s USING (task_id)
  WHERE m.deleted_at IS NULL
  UNION ALL
  SELECT s.*, 0, 0, coalesce(l.pm_sq_ft, l.sq_ft, 0), coalesce(l.pm_gallons, l.gallons, 0)
  FROM task_locations l JOIN scope s USING (task_id) WHERE l.deleted_at IS NULL)
SELECT month, region, category, sum(tenths) / 10.0 AS labor_hours, sum(material) AS material,
       sum(sq_ft) AS sq_ft, sum(gallons) AS gallons, count(DISTINCT work_order_id) AS work_orders,
       CASE WHEN sum(tenths) / 10.0 >= 0.05 THEN sum(sq_ft) / (sum(tenths) / 10.0) END AS sq_ft_per_hour
FROM recorded GROUP BY month, region, category
