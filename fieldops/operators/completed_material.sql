-- Live material of the service's own material on tasks with material_complete set, per work order.
SELECT t.work_order_id, round(sum(m.actual), 0) AS act_material
FROM task_material m
JOIN tasks t ON t.id = m.task_id
JOIN work_orders w ON w.id = t.work_order_id
JOIN services s ON s.id = w.service_id
WHERE t.material_complete IS NOT NULL AND m.material_id = s.material_id AND m.deleted_at IS NULL
GROUP BY t.work_order_id
