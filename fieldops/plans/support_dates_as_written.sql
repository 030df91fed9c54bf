-- Printed support dates per job: text maxima of MM-dd-yyyy dates over live support work of live jobs.
WITH d AS (
  SELECT work_order_id,
         max(CASE WHEN date < TIMESTAMP '2025-01-01 00:00:00' THEN date END) AS last_date,
         min(CASE WHEN date > TIMESTAMP '2025-01-01 00:00:00' THEN date END) AS next_date
  FROM tasks GROUP BY work_order_id),
sup AS (
  SELECT w.id AS work_order_id, w.job_id
  FROM work_orders w JOIN services s ON s.id = w.service_id JOIN jobs j ON j.id = w.job_id
  WHERE w.deleted_at IS NULL AND j.deleted_at IS NULL AND s.service_categories_id = 5)
SELECT s.job_id,
       coalesce(max(strftime(d.last_date, '%m-%d-%Y')), 'None') AS last_text,
       coalesce(max(strftime(d.next_date, '%m-%d-%Y')), ' ') AS next_text
FROM sup s LEFT JOIN d ON d.work_order_id = s.work_order_id
GROUP BY s.job_id
