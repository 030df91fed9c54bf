-- Row count of every source table, read whole.
SELECT 'jobs' AS table_name, count(*)::BIGINT AS row_count FROM jobs
UNION ALL SELECT 'work_orders', count(*) FROM work_orders
UNION ALL SELECT 'services', count(*) FROM services
UNION ALL SELECT 'work_order_statuses', count(*) FROM work_order_statuses
UNION ALL SELECT 'project_stages', count(*) FROM project_stages
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'tasks', count(*) FROM tasks
UNION ALL SELECT 'timeclock', count(*) FROM timeclock
UNION ALL SELECT 'task_material', count(*) FROM task_material
UNION ALL SELECT 'task_locations', count(*) FROM task_locations
UNION ALL SELECT 'work_order_services_json', count(*) FROM work_order_services_json
UNION ALL SELECT 'work_order_subcontractors', count(*) FROM work_order_subcontractors
