-- Repair service names (priority order) and completion year (text comparison) per job.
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
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id
                               ORDER BY order_by_category ASC NULLS FIRST, order_by_service ASC NULLS FIRST,
                                        work_order_id ASC NULLS FIRST) AS rank
  FROM scope WHERE category IN (2, 3)),
firsts AS (SELECT job_id, abbreviation, min(rank) AS r FROM ranked
           WHERE abbreviation IS NOT NULL GROUP BY job_id, abbreviation),
names AS (
  SELECT j.job_id, string_agg(f.abbreviation, ', ' ORDER BY f.r) AS names
  FROM (SELECT DISTINCT job_id FROM ranked) j LEFT JOIN firsts f ON f.job_id = j.job_id
  GROUP BY j.job_id),
yr AS (
  SELECT r.job_id,
         CASE WHEN count(d.next_date) = 0
               AND count(*) FILTER (WHERE NOT coalesce(r.work_order_status_id IN (3, 4, 7), false)) = 0
               AND count(d.last_date) > 0 THEN right(max(strftime(d.last_date, '%m-%d-%Y')), 4)
              ELSE '' END AS completion_year
  FROM ranked r LEFT JOIN d ON d.work_order_id = r.work_order_id
  GROUP BY r.job_id)
SELECT yr.job_id, names.names, yr.completion_year FROM yr JOIN names ON names.job_id = yr.job_id
