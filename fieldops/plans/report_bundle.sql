-- Row counts of the four bundled results at one report time.
WITH scope AS (
  SELECT w.id AS work_order_id, w.job_id, w.service_id, w.work_order_status_id,
         s.service_categories_id AS category, s.abbreviation, s.order_by_category, s.order_by_service
  FROM work_orders w
  JOIN services s ON s.id = w.service_id
  JOIN jobs j ON j.id = w.job_id
  WHERE w.deleted_at IS NULL AND j.deleted_at IS NULL
    AND j.project_stage_id IS NOT NULL AND j.project_stage_id <> 10),
eligible AS (
  SELECT id FROM jobs j
  WHERE j.deleted_at IS NULL AND j.project_status_id IS NOT NULL AND j.project_status_id <> 10
    AND j.name IS NOT NULL AND lower(j.name) NOT LIKE '%warranty%' AND lower(j.name) NOT LIKE '%test%'),
field AS (SELECT DISTINCT w.job_id FROM work_orders w JOIN services s ON s.id = w.service_id
          WHERE w.deleted_at IS NULL AND s.service_categories_id IN (1, 2, 3))
SELECT 'surface_report' AS report,
       (SELECT count(*) FROM eligible WHERE id IN (SELECT job_id FROM scope WHERE category IN (1, 2, 3)))::BIGINT
         AS row_count
UNION ALL SELECT 'repair_report',
       (SELECT count(*) FROM eligible WHERE id IN (SELECT job_id FROM scope WHERE category IN (2, 3)))
UNION ALL SELECT 'margin_worksheet', (SELECT count(*) FROM eligible WHERE id IN (SELECT job_id FROM field))
UNION ALL SELECT 'service_list', (SELECT count(*) FROM work_orders)
