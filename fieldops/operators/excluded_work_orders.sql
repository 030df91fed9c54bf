-- Every reason why a work order is left out of the reports.
WITH w AS (
  SELECT w.id, w.job_id, w.deleted_at IS NOT NULL AS deleted, s.id IS NULL AS no_service,
         j.id IS NULL AS no_job, j.deleted_at AS job_deleted_at, j.project_stage_id AS stage,
         j.project_status_id AS status, lower(j.name) AS name
  FROM work_orders w LEFT JOIN services s ON s.id = w.service_id LEFT JOIN jobs j ON j.id = w.job_id)
SELECT id AS work_order_id, job_id, 'deleted' AS reason FROM w WHERE deleted
UNION ALL SELECT id, job_id, 'no_service' FROM w WHERE no_service
UNION ALL SELECT id, job_id, 'no_job' FROM w WHERE no_job
UNION ALL SELECT id, job_id, 'job_deleted' FROM w WHERE NOT no_job AND job_deleted_at IS NOT NULL
UNION ALL SELECT id, job_id, 'job_stage' FROM w WHERE NOT no_job AND coalesce(stage, 10) = 10
UNION ALL SELECT id, job_id, 'job_status' FROM w WHERE NOT no_job AND coalesce(status, 10) = 10
UNION ALL SELECT id, job_id, 'job_name' FROM w
  WHERE NOT no_job AND (name IS NULL OR name LIKE '%warranty%' OR name LIKE '%test%')
