-- Year a job's surface work finished (greatest last date compared as MM-dd-yyyy text), or ''.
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
r AS (
  SELECT s.job_id, s.work_order_status_id, d.last_date, d.next_date,
         strftime(d.last_date, '%m-%d-%Y') AS last_text
  FROM scope s LEFT JOIN d ON d.work_order_id = s.work_order_id
  WHERE s.category IN (1))
SELECT job_id, CASE WHEN count(next_date) = 0
            AND count(*) FILTER (WHERE NOT coalesce(work_order_status_id IN (3, 4, 7), false)) = 0
            AND count(last_date) > 0 THEN right(max(last_text), 4) ELSE '' END AS completion_year
FROM r GROUP BY job_id
