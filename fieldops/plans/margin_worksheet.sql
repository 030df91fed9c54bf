-- Margin worksheet rows: header and surface completion year (dates compared as dates) of eligible jobs
-- with live surface or repair work; money columns blank.
WITH scope AS (
  SELECT w.id AS work_order_id, w.job_id, w.service_id, w.work_order_status_id,
         s.service_categories_id AS category, s.abbreviation, s.order_by_category, s.order_by_service
  FROM work_orders w
  JOIN services s ON s.id = w.service_id
  JOIN jobs j ON j.id = w.job_id
  WHERE w.deleted_at IS NULL AND j.deleted_at IS NULL
    AND j.project_stage_id IS NOT NULL AND j.project_stage_id <> 10),
d AS (
  SELECT work_order_id,
         max(CASE WHEN date < TIMESTAMP '2025-01-01 00:00:00' THEN date END) AS last_date,
         min(CASE WHEN date > TIMESTAMP '2025-01-01 00:00:00' THEN date END) AS next_date
  FROM tasks GROUP BY work_order_id),
yr AS (
  SELECT s.job_id,
         CASE WHEN count(d.next_date) = 0
               AND count(*) FILTER (WHERE NOT coalesce(s.work_order_status_id IN (3, 4, 7), false)) = 0
               AND count(d.last_date) > 0 THEN CAST(year(max(d.last_date)) AS VARCHAR)
              ELSE '' END AS completion_year
  FROM scope s LEFT JOIN d ON d.work_order_id = s.work_order_id
  WHERE s.category = 1
  GROUP BY s.job_id)
SELECT j.id AS job_id,
       CASE j.region_id WHEN 1 THEN 'HAU' WHEN 2 THEN 'HAA' WHEN 4 THEN 'HAU - SE'
                        WHEN 5 THEN 'HAU - TX' WHEN 3 THEN 'Unknown' ELSE 'Null' END AS region,
       j.sub_region_id, j.location_id, j.name AS job_name, ps.display_name AS stage_name,
       coalesce(e.first_name, '') || ' ' || coalesce(e.last_name, '') AS estimator_name,
       coalesce(m.first_name, '') || ' ' || coalesce(m.last_name, '') AS manager_name,
       coalesce(yr.completion_year, '') AS completion_year,
       '' AS ns_inv_yr, '' AS st_revenue, '' AS st_cost, '' AS st_gm, '' AS st_gm_pct,
       '' AS repair_rev, '' AS repair_cost, '' AS repair_gm, '' AS repair_gm_pct,
       '' AS ttl_revenue, '' AS ttl_cost, '' AS ttl_gm, '' AS ttl_gm_pct
FROM jobs j
LEFT JOIN project_stages ps ON ps.id = j.project_stage_id
LEFT JOIN users e ON e.id = j.estimator_id
LEFT JOIN users m ON m.id = j.manager_id
LEFT JOIN yr ON yr.job_id = j.id
WHERE j.deleted_at IS NULL AND j.project_status_id IS NOT NULL AND j.project_status_id <> 10
  AND j.name IS NOT NULL AND lower(j.name) NOT LIKE '%warranty%' AND lower(j.name) NOT LIKE '%test%'
  AND EXISTS (SELECT 1 FROM work_orders w JOIN services s ON s.id = w.service_id
              WHERE w.job_id = j.id AND w.deleted_at IS NULL AND s.service_categories_id IN (1, 2, 3))
