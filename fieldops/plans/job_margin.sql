-- Revenue, cost and gross margin per job and category group, rates looked up as of each item.
WITH scope AS (
  SELECT w.id AS work_order_id, w.job_id, s.service_categories_id AS category,
         j.project_stage_id IN (SELECT id FROM project_stages) AS stage_known
  FROM work_orders w JOIN services s ON s.id = w.service_id JOIN jobs j ON j.id = w.job_id
  WHERE w.deleted_at IS NULL AND j.deleted_at IS NULL AND j.project_stage_id <> 10),
worker_rates AS (
  SELECT user_id, valid_from, arg_max(hourly_rate, id) AS rate FROM labor_rates
  WHERE valid_from IS NOT NULL AND hourly_rate IS NOT NULL GROUP BY ALL),
prices AS (
  SELECT material_id, valid_from, arg_max(unit_cost, id) AS rate FROM material_prices
  WHERE valid_from IS NOT NULL AND unit_cost IS NOT NULL GROUP BY ALL),
punches AS (
  SELECT t.work_order_id, c.user_id, c."in" AS began, sign(c.m) * ((abs(c.m) + 3) // 6) / 10.0 AS hours
  FROM (SELECT *, date_diff('minute', date_trunc('minute', "in"), date_trunc('minute', "out")) AS m
        FROM timeclock WHERE deleted_at IS NULL AND "in" IS NOT NULL AND "out" IS NOT NULL) c
  JOIN tasks t ON t.id = c.task_id JOIN scope s ON s.work_order_id = t.work_order_id
  WHERE s.stage_known),
used AS (
  SELECT t.work_order_id, m.material_id, t.date, m.actual
  FROM task_material m JOIN tasks t ON t.id = m.task_id
  WHERE m.deleted_at IS NULL AND m.actual IS NOT NULL),
deployed AS (
  SELECT DISTINCT t.work_order_id, t.id AS task_id, m.fleet_id
  FROM task_material m JOIN tasks t ON t.id = m.task_id
  WHERE m.deleted_at IS NULL AND m.actual IS NOT NULL AND m.fleet_id IS NOT NULL
    AND t.task_status_id IS NOT NULL AND t.task_status_id <> 8),
subcontracts AS (
  SELECT work_order_id, trim(bid) AS b FROM work_order_subcontractors WHERE deleted_at IS NULL),
items AS (
  SELECT work_order_id, 'revenue' AS kind, amount AS value, invoice_date, 0 AS unpriced
  FROM invoices WHERE deleted_at IS NULL
  UNION ALL
  SELECT p.work_order_id, 'labor', p.hours * r.rate, NULL, (p.hours <> 0 AND r.rate IS NULL)::INT
  FROM punches p ASOF LEFT JOIN worker_rates r ON r.user_id = p.user_id AND p.began >= r.valid_from
  UNION ALL
  SELECT u.work_order_id, 'material', u.actual * r.rate, NULL, (u.actual <> 0 AND r.rate IS NULL)::INT
  FROM used u ASOF LEFT JOIN prices r ON r.material_id = u.material_id AND u.date >= r.valid_from
  UNION ALL
  SELECT d.work_order_id, 'equipment', k.day_rate, NULL, (k.day_rate IS NULL)::INT
  FROM deployed d LEFT JOIN trucks k ON k.id = d.fleet_id
  UNION ALL
  SELECT work_order_id, 'subcontract', TRY_CAST(b AS DOUBLE), NULL, 0 FROM subcontracts
  WHERE regexp_full_match(b, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND NOT isinf(TRY_CAST(b AS DOUBLE))),
grouped AS (
  SELECT work_order_id, job_id, 'total' AS category_group FROM scope
  UNION ALL
  SELECT work_order_id, job_id, CASE category WHEN 1 THEN 'surface' WHEN 4 THEN 'subcontracted'
                                              WHEN 5 THEN 'support' ELSE 'repair' END
  FROM scope WHERE category IN (1, 2, 3, 4, 5)),
sums AS (
  SELECT g.job_id, g.category_group,
         coalesce(sum(value) FILTER (kind = 'revenue'), 0) AS revenue,
         year(max(invoice_date)) AS invoice_year,
         coalesce(sum(value) FILTER (kind = 'labor'), 0) AS labor_cost,
         coalesce(sum(value) FILTER (kind = 'material'), 0) AS material_cost,
         coalesce(sum(value) FILTER (kind = 'equipment'), 0) AS equipment_cost,
         coalesce(sum(value) FILTER (kind = 'subcontract'), 0) AS subcontract_cost,
         coalesce(sum(unpriced), 0)::BIGINT AS unpriced
  FROM grouped g LEFT JOIN items i ON i.work_order_id = g.work_order_id GROUP BY ALL)
SELECT job_id, category_group, revenue, invoice_year, labor_cost, material_cost, equipment_cost,
       subcontract_cost, labor_cost + material_cost + equipment_cost + subcontract_cost AS total_cost,
       revenue - total_cost AS gm,
       CASE WHEN revenue >= 0.01 THEN 100 * gm / revenue END AS gm_pct, unpriced
FROM sums
