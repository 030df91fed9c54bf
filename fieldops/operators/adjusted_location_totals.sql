-- Square feet and gallons per in-scope work order, manager override first, chosen per row.
SELECT w.job_id, w.id AS work_order_id,
       sum(coalesce(l.pm_sq_ft, l.sq_ft, 0)) AS adj_sq_ft,
       sum(coalesce(l.pm_gallons, l.gallons, 0)) AS adj_gallons
FROM task_locations l
JOIN tasks t ON t.id = l.task_id
JOIN work_orders w ON w.id = t.work_order_id
JOIN services s ON s.id = w.service_id
JOIN jobs j ON j.id = w.job_id
WHERE l.deleted_at IS NULL AND w.deleted_at IS NULL AND j.deleted_at IS NULL
  AND j.project_stage_id IS NOT NULL AND j.project_stage_id <> 10
GROUP BY w.job_id, w.id
