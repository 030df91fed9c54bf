-- Printed rows per work order of the detail report for the estimator heading the most eligible jobs:
-- max(1, live specifications) x max(1, subcontractor rows, deleted included).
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
eligible AS (
  SELECT * FROM jobs j
  WHERE j.deleted_at IS NULL AND j.project_status_id IS NOT NULL AND j.project_status_id <> 10
    AND j.name IS NOT NULL AND lower(j.name) NOT LIKE '%warranty%' AND lower(j.name) NOT LIKE '%test%'),
chosen AS (
  SELECT estimator_id FROM eligible WHERE estimator_id IS NOT NULL
  GROUP BY estimator_id ORDER BY count(*) DESC, estimator_id LIMIT 1),
ns AS (SELECT work_order_id, count(*) AS n FROM work_order_services_json WHERE deleted_at IS NULL GROUP BY 1),
nb AS (SELECT work_order_id, count(*) AS n FROM work_order_subcontractors GROUP BY 1)
SELECT s.work_order_id, s.job_id, (greatest(coalesce(ns.n, 0), 1) * greatest(coalesce(nb.n, 0), 1))::BIGINT AS rows
FROM scope s
JOIN eligible e ON e.id = s.job_id
JOIN chosen c ON c.estimator_id = e.estimator_id
LEFT JOIN ns ON ns.work_order_id = s.work_order_id
LEFT JOIN nb ON nb.work_order_id = s.work_order_id
