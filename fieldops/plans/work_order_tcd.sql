-- One completion label per in-scope work order: subcontractor quarter and year for subcontracted work,
-- else the newest live specification's season and year.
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
sub AS (SELECT work_order_id, coalesce(tcd_qtr, 'TBD') || ' - ' || coalesce(tcd_year, 'TBD') AS tcd
FROM (SELECT *, row_number() OVER (PARTITION BY work_order_id
                                   ORDER BY tcd_year DESC NULLS LAST, tcd_qtr DESC NULLS LAST, id DESC) AS rn
      FROM work_order_subcontractors WHERE deleted_at IS NULL)
WHERE rn = 1),
latest AS (SELECT id, work_order_id, service_id, fields, created_at, updated_at, deleted_at
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY work_order_id ORDER BY updated_at DESC NULLS LAST, id DESC) AS rn FROM work_order_services_json WHERE deleted_at IS NULL) WHERE rn = 1)),
spec AS (
  SELECT work_order_id,
    coalesce(CASE WHEN json_valid(fields) THEN
               CASE WHEN json_type(fields, '$.serviceConditions.completion_season') NOT IN ('OBJECT', 'ARRAY')
                    THEN json_extract_string(fields, '$.serviceConditions.completion_season') END END, 'TBD')
    || ' - ' ||
    coalesce(CASE WHEN json_valid(fields) THEN
               CASE WHEN json_type(fields, '$.serviceConditions.completion_year') NOT IN ('OBJECT', 'ARRAY')
                    THEN json_extract_string(fields, '$.serviceConditions.completion_year') END END, 'TBD') AS tcd
  FROM latest)
SELECT s.work_order_id,
       CASE WHEN s.category = 4 THEN coalesce(sub.tcd, 'TBD - TBD') ELSE coalesce(spec.tcd, 'TBD - TBD') END AS tcd
FROM scope s
LEFT JOIN sub ON sub.work_order_id = s.work_order_id
LEFT JOIN spec ON spec.work_order_id = s.work_order_id
