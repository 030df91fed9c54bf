-- The first three surface id slots per job as printed, one slot per base row.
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
r AS (SELECT job_id, work_order_id, row_number() OVER (PARTITION BY job_id ORDER BY work_order_id) AS rn FROM base)
SELECT job_id,
       max(CASE WHEN rn = 1 THEN work_order_id::VARCHAR END) AS id_1,
       max(CASE WHEN rn = 2 THEN work_order_id::VARCHAR END) AS id_2,
       max(CASE WHEN rn = 3 THEN work_order_id::VARCHAR END) AS id_3
FROM r GROUP BY job_id
