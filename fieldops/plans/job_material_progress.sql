-- Estimated and placed material and percent complete per job, surface and repair, each work order once.
WITH scope AS (
  SELECT w.id AS work_order_id, w.job_id, w.service_id, w.work_order_status_id,
         s.service_categories_id AS category,
         CASE s.service_categories_id WHEN 1 THEN 'surface' WHEN 2 THEN 'repair' WHEN 3 THEN 'repair'
                                      WHEN 5 THEN 'support' WHEN 4 THEN 'subcontracted' END AS category_group
  FROM work_orders w
  JOIN services s ON s.id = w.service_id
  JOIN jobs j ON j.id = w.job_id
  WHERE w.deleted_at IS NULL AND j.deleted_at IS NULL
    AND j.project_stage_id IS NOT NULL AND j.project_stage_id <> 10),
est AS (WITH docs AS (
  SELECT id, work_order_id, service_id, fields, updated_at, deleted_at,
         CASE WHEN json_valid(fields) THEN
           CASE json_type(fields, '$.areaDetails')
             WHEN 'ARRAY' THEN json_extract(fields, '$.areaDetails[*]')
             WHEN 'OBJECT' THEN json_extract(fields, '$.areaDetails.*') END END AS areas
  FROM (SELECT * FROM work_order_services_json WHERE deleted_at IS NULL)),
a AS (
  SELECT d.*, unnest(d.areas) AS area, generate_subscripts(d.areas, 1) - 1 AS area_index
  FROM docs d WHERE d.areas IS NOT NULL),
t AS (
  SELECT *,
    CASE WHEN json_type(area, '$.area_sq_ft_total') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(area, '$.area_sq_ft_total') END AS sq_ft_total,
    CASE WHEN json_type(area, '$.area_app_rate') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(area, '$.area_app_rate') END AS app_rate,
    CASE WHEN json_type(area, '$.area_new_app_rate') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(area, '$.area_new_app_rate') END AS new_app_rate,
    CASE WHEN json_type(area, '$.area_est_box_count') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(area, '$.area_est_box_count') END AS est_box_count,
    CASE WHEN json_type(area, '$.area_type') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(area, '$.area_type') END AS area_type,
    CASE WHEN json_type(area, '$.area_length') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(area, '$.area_length') END AS length
  FROM a),
n AS (
  SELECT *,
    CASE WHEN trim(sq_ft_total) = '' THEN 0.0 WHEN regexp_full_match(trim(sq_ft_total), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sq_ft_total) AS DOUBLE) END AS sq_n,
    CASE WHEN trim(app_rate) = '' THEN 0.0 WHEN regexp_full_match(trim(app_rate), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(app_rate) AS DOUBLE) END AS rate_n,
    CASE WHEN trim(new_app_rate) = '' THEN 0.0 WHEN regexp_full_match(trim(new_app_rate), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(new_app_rate) AS DOUBLE) END AS new_rate_n,
    CASE WHEN trim(est_box_count) = '' THEN 0.0 WHEN regexp_full_match(trim(est_box_count), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(est_box_count) AS DOUBLE) END AS box_n,
    CASE WHEN trim(length) = '' THEN 0.0 WHEN regexp_full_match(trim(length), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(length) AS DOUBLE) END AS len_n
  FROM t),
e AS (
  SELECT work_order_id, service_id,
    CASE WHEN service_id = 9 THEN coalesce(sq_n, 0) / nullif(CASE WHEN new_app_rate IS NOT NULL AND trim(new_app_rate) <> '' THEN new_rate_n ELSE rate_n END, 0)
         WHEN service_id IN (10, 12, 27, 28) THEN coalesce(sq_n, 0) / CASE WHEN new_rate_n IS NOT NULL AND new_rate_n <> 0 THEN new_rate_n WHEN rate_n IS NOT NULL AND rate_n <> 0 THEN rate_n END
         WHEN service_id IN (7, 17, 26, 30) THEN coalesce(box_n, 0) END AS v
  FROM n)
SELECT work_order_id, service_id, round(sum(v), 0) AS est_material FROM e GROUP BY work_order_id, service_id),
act_all AS (SELECT t.work_order_id, round(sum(m.actual), 0) AS act_material
FROM task_material m
JOIN tasks t ON t.id = m.task_id
JOIN work_orders w ON w.id = t.work_order_id
JOIN services s ON s.id = w.service_id
WHERE t.material_complete IS NOT NULL AND m.material_id = s.material_id AND m.deleted_at IS NULL
GROUP BY t.work_order_id),
act_active AS (
  SELECT t.work_order_id, round(sum(m.actual), 0) AS act_material
  FROM task_material m
  JOIN tasks t ON t.id = m.task_id
  JOIN work_orders w ON w.id = t.work_order_id
  JOIN services s ON s.id = w.service_id
  WHERE t.material_complete IS NOT NULL AND m.material_id = s.material_id AND m.deleted_at IS NULL
    AND t.task_status_id IS NOT NULL AND t.task_status_id <> 8
  GROUP BY t.work_order_id),
g AS (
  SELECT s.job_id, s.category_group, sum(e.est_material) AS est,
         sum(CASE WHEN s.category_group = 'repair' THEN aa.act_material ELSE a.act_material END) AS act
  FROM scope s
  LEFT JOIN est e ON e.work_order_id = s.work_order_id AND e.service_id = s.service_id
  LEFT JOIN act_all a ON a.work_order_id = s.work_order_id
  LEFT JOIN act_active aa ON aa.work_order_id = s.work_order_id
  WHERE s.category_group IN ('surface', 'repair')
  GROUP BY s.job_id, s.category_group)
SELECT job_id, category_group, est AS est_material, act AS act_material, CASE WHEN est IS NOT NULL AND act IS NOT NULL AND est > 0
            THEN CAST(CAST(round((act / est) * 100, 0) AS BIGINT) AS VARCHAR) || '%' ELSE '0%' END AS pct_complete
FROM g
