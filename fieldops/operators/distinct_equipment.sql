-- Distinct trucks that carried live material on active tasks, per live work order with a service.
SELECT t.work_order_id, count(DISTINCT m.fleet_id)::BIGINT AS equipment
FROM task_material m
JOIN tasks t ON t.id = m.task_id
JOIN work_orders w ON w.id = t.work_order_id
JOIN services s ON s.id = w.service_id
WHERE m.deleted_at IS NULL AND m.actual IS NOT NULL
  AND t.task_status_id IS NOT NULL AND t.task_status_id <> 8 AND w.deleted_at IS NULL
GROUP BY t.work_order_id
