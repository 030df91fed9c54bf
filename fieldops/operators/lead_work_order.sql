-- Status, completion label and work dates of each job's lead surface work order.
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
d AS (
  SELECT work_order_id,
         max(CASE WHEN date < TIMESTAMP '2025-01-01 00:00:00' THEN date END) AS last_date,
         min(CASE WHEN date > TIMESTAMP '2025-01-01 00:00:00' THEN date END) AS next_date
  FROM tasks GROUP BY work_order_id),
newest AS (
  SELECT work_order_id, fields FROM (
    SELECT *, row_number() OVER (PARTITION BY work_order_id ORDER BY updated_at DESC NULLS LAST, id DESC) AS rn
    FROM work_order_services_json) WHERE rn = 1),
tcd AS (
  SELECT work_order_id,
    coalesce(CASE WHEN json_valid(fields) THEN
               CASE WHEN json_type(fields, '$.serviceConditions.completion_season') NOT IN ('OBJECT', 'ARRAY')
                    THEN json_extract_string(fields, '$.serviceConditions.completion_season') END END, 'TBD')
    || ' - ' ||
    coalesce(CASE WHEN json_valid(fields) THEN
               CASE WHEN json_type(fields, '$.serviceConditions.completion_year') NOT IN ('OBJECT', 'ARRAY')
                    THEN json_extract_string(fields, '$.serviceConditions.completion_year') END END, 'TBD') AS tcd
  FROM newest)
SELECT l.job_id, l.work_order_id AS lead_work_order_id, st.name AS status_name, tcd.tcd,
       coalesce(strftime(d.last_date, '%m-%d-%Y'), 'None') AS last_text,
       coalesce(strftime(d.next_date, '%m-%d-%Y'), ' ') AS next_text
FROM ranked l
LEFT JOIN work_order_statuses st ON st.id = l.work_order_status_id
LEFT JOIN tcd ON tcd.work_order_id = l.work_order_id
LEFT JOIN d ON d.work_order_id = l.work_order_id
WHERE l.rank = 1
