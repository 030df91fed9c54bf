-- Crew hours that planned tasks (after 2025-01-01) will need, by past hours per task of their service.
WITH scope AS (
  SELECT w.id AS work_order_id, w.service_id, s.service_categories_id AS category, j.region_id,
         j.project_stage_id IN (SELECT id FROM project_stages) AS stage_known
  FROM work_orders w JOIN services s ON s.id = w.service_id JOIN jobs j ON j.id = w.job_id
  WHERE w.deleted_at IS NULL AND j.deleted_at IS NULL AND j.project_stage_id <> 10),
active AS (SELECT t.id, t.date, s.* FROM tasks t JOIN scope s USING (work_order_id) WHERE t.task_status_id <> 8),
pace AS (
  SELECT a.service_id, sum(coalesce(sign(m) * ((abs(m) + 3) // 6) / 10.0, 0)) / count(DISTINCT a.id) AS hours_per_task
  FROM (SELECT *, date_diff('minute', date_trunc('minute', "in"), date_trunc('minute', "out")) AS m FROM timeclock WHERE deleted_at IS NULL) c JOIN active a ON a.id = c.task_id
  WHERE a.stage_known AND a.date < TIMESTAMP '2025-01-01' GROUP BY ALL)
SELECT date_trunc('month', a.date)::DATE AS month,
       CASE a.region_id WHEN 1 THEN 'HAU' WHEN 2 THEN 'HAA' WHEN 4 THEN 'HAU - SE'
                        WHEN 5 THEN 'HAU - TX' WHEN 3 THEN 'Unknown' ELSE 'Null' END AS region,
       a.category, count(*) AS tasks, count(DISTINCT a.work_order_id) AS work_orders,
       coalesce(sum(p.hours_per_task), 0) AS expected_hours,
       count(*) FILTER (p.hours_per_task IS NULL) AS unrated_tasks
FROM active a LEFT JOIN pace p ON p.service_id = a.service_id
WHERE a.date > TIMESTAMP '2025-01-01' GROUP BY ALL
