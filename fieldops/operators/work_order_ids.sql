-- The three smallest in-scope surface work order ids of each job as text, and the full ascending list.
WITH scope AS (
  SELECT w.id AS work_order_id, w.job_id, w.service_id, w.work_order_status_id,
         s.service_categories_id AS category, s.abbreviation, s.order_by_category, s.order_by_service
  FROM work_orders w
  JOIN services s ON s.id = w.service_id
  JOIN jobs j ON j.id = w.job_id
  WHERE w.deleted_at IS NULL AND j.deleted_at IS NULL
    AND j.project_stage_id IS NOT NULL AND j.project_stage_id <> 10),
ids AS (SELECT DISTINCT job_id, work_order_id FROM scope WHERE category IN (1)),
r AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY work_order_id) AS rn FROM ids)
SELECT job_id,
       max(CASE WHEN rn = 1 THEN work_order_id::VARCHAR END) AS id_1,
       max(CASE WHEN rn = 2 THEN work_order_id::VARCHAR END) AS id_2,
       max(CASE WHEN rn = 3 THEN work_order_id::VARCHAR END) AS id_3,
       NULL::VARCHAR AS id_4,
       string_agg(work_order_id::VARCHAR, ', ' ORDER BY work_order_id) AS id_list
FROM r GROUP BY job_id
