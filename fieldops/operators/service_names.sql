-- Distinct surface service abbreviations of each job in priority order, joined by ', '.
WITH scope AS (
  SELECT w.id AS work_order_id, w.job_id, w.service_id, w.work_order_status_id,
         s.service_categories_id AS category, s.abbreviation, s.order_by_category, s.order_by_service
  FROM work_orders w
  JOIN services s ON s.id = w.service_id
  JOIN jobs j ON j.id = w.job_id
  WHERE w.deleted_at IS NULL AND j.deleted_at IS NULL
    AND j.project_stage_id IS NOT NULL AND j.project_stage_id <> 10),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id
                               ORDER BY order_by_category ASC NULLS FIRST, order_by_service ASC NULLS FIRST,
                                        work_order_id ASC NULLS FIRST) AS rank
  FROM scope WHERE category IN (1)),
firsts AS (SELECT job_id, abbreviation, min(rank) AS r FROM ranked
           WHERE abbreviation IS NOT NULL GROUP BY job_id, abbreviation)
SELECT j.job_id, string_agg(f.abbreviation, ', ' ORDER BY f.r) AS names
FROM (SELECT DISTINCT job_id FROM ranked) j LEFT JOIN firsts f ON f.job_id = j.job_id
GROUP BY j.job_id
