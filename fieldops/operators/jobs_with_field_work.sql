-- Eligible jobs with a live surface or repair work order (stage not checked).
SELECT j.id AS job_id
FROM jobs j
WHERE j.deleted_at IS NULL AND j.project_status_id IS NOT NULL AND j.project_status_id <> 10
  AND j.name IS NOT NULL
  AND lower(j.name) NOT LIKE '%warranty%' AND lower(j.name) NOT LIKE '%test%'
  AND EXISTS (SELECT 1 FROM work_orders w JOIN services s ON s.id = w.service_id
              WHERE w.job_id = j.id AND w.deleted_at IS NULL
                AND s.service_categories_id IN (1, 2, 3))
