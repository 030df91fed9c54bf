-- Every source row under the first reason that keeps it out of the reports.
WITH recorded AS (
  SELECT 'labor' AS source, c.deleted_at, t.id IS NULL AS no_task, t.work_order_id, coalesce(sign(m) * ((abs(m) + 3) // 6) / 10.0, 0) AS amount
  FROM (SELECT *, date_diff('minute', date_trunc('minute', "in"), date_trunc('minute', "out")) AS m FROM timeclock) c LEFT JOIN tasks t ON t.id = c.task_id
  UNION ALL
  SELECT 'material', m.deleted_at, t.id IS NULL, t.work_order_id, coalesce(m.actual, 0)
  FROM task_material m LEFT JOIN tasks t ON t.id = m.task_id
  UNION ALL SELECT 'invoices', deleted_at, false, work_order_id, coalesce(amount, 0) FROM invoices
  UNION ALL
  SELECT 'subcontracts', deleted_at, false, work_order_id,
         CASE WHEN regexp_full_match(trim(bid), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN coalesce(TRY_CAST(trim(bid) AS DOUBLE), 0) ELSE 0 END
  FROM work_order_subcontractors)
SELECT r.source,
       CASE WHEN r.deleted_at IS NOT NULL THEN 'row_deleted' WHEN r.no_task THEN 'no_task'
            WHEN w.id IS NULL THEN 'no_work_order' WHEN w.deleted_at IS NOT NULL THEN 'deleted'
            WHEN s.id IS NULL THEN 'no_service' WHEN j.id IS NULL THEN 'no_job'
            WHEN j.deleted_at IS NOT NULL THEN 'job_deleted' WHEN coalesce(j.project_stage_id, 10) = 10 THEN 'job_stage'
            WHEN coalesce(j.project_status_id, 10) = 10 THEN 'job_status'
            WHEN j.name IS NULL OR lower(j.name) LIKE '%warranty%' OR lower(j.name) LIKE '%test%' THEN 'job_name'
            WHEN r.source = 'labor' AND p.id IS NULL THEN 'no_stage' ELSE 'reported' END AS reason,
       count(*) AS row_count, sum(r.amount) AS amount
FROM recorded r LEFT JOIN work_orders w ON w.id = r.work_order_id LEFT JOIN services s ON s.id = w.service_id
LEFT JOIN jobs j ON j.id = w.job_id LEFT JOIN project_stages p ON p.id = j.project_stage_id
GROUP BY ALL
