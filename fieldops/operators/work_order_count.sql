-- In-scope surface work orders per job.
SELECT w.job_id, count(*)::BIGINT AS wo_count
FROM work_orders w
JOIN services s ON s.id = w.service_id
JOIN jobs j ON j.id = w.job_id
WHERE w.deleted_at IS NULL AND s.service_categories_id IN (1)
  AND j.deleted_at IS NULL AND j.project_stage_id IS NOT NULL AND j.project_stage_id <> 10
GROUP BY w.job_id
