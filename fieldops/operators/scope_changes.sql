-- Each live specification version beside the one before it.
WITH docs AS (
  SELECT id, work_order_id, service_id, fields, updated_at, deleted_at,
         CASE WHEN json_valid(fields) THEN
           CASE json_type(fields, '$.areaDetails')
             WHEN 'ARRAY' THEN json_extract(fields, '$.areaDetails[*]')
             WHEN 'OBJECT' THEN json_extract(fields, '$.areaDetails.*') END END AS areas
  FROM work_order_services_json WHERE deleted_at IS NULL AND work_order_id IS NOT NULL),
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
  SELECT id, sq_n,
    CASE WHEN service_id = 9 THEN coalesce(sq_n, 0) / nullif(CASE WHEN new_app_rate IS NOT NULL AND trim(new_app_rate) <> '' THEN new_rate_n ELSE rate_n END, 0)
         WHEN service_id IN (10, 12, 27, 28) THEN coalesce(sq_n, 0) / CASE WHEN new_rate_n IS NOT NULL AND new_rate_n <> 0 THEN new_rate_n WHEN rate_n IS NOT NULL AND rate_n <> 0 THEN rate_n END
         WHEN service_id IN (7, 17, 26, 30) THEN coalesce(box_n, 0) END AS v
  FROM n),
measures AS (SELECT id, sum(sq_n) AS sq_ft, round(sum(v), 0) AS est_material FROM e GROUP BY id),
labels AS (
SELECT id AS spec_id, work_order_id,
  coalesce(CASE WHEN json_valid(fields) THEN
             CASE WHEN json_type(fields, '$.serviceConditions.completion_season') NOT IN ('OBJECT', 'ARRAY')
                  THEN json_extract_string(fields, '$.serviceConditions.completion_season') END END, 'TBD')
  || ' - ' ||
  coalesce(CASE WHEN json_valid(fields) THEN
             CASE WHEN json_type(fields, '$.serviceConditions.completion_year') NOT IN ('OBJECT', 'ARRAY')
                  THEN json_extract_string(fields, '$.serviceConditions.completion_year') END END, 'TBD') AS tcd
FROM work_order_services_json),
versions AS (
  SELECT s.id AS spec_id, s.work_order_id, s.updated_at, m.sq_ft, m.est_material, l.tcd
  FROM work_order_services_json s LEFT JOIN measures m ON m.id = s.id JOIN labels l ON l.spec_id = s.id
  WHERE s.deleted_at IS NULL AND s.work_order_id IS NOT NULL)
SELECT work_order_id, spec_id, lag(spec_id) OVER w AS previous_spec_id, row_number() OVER w AS version, updated_at,
       lag(sq_ft) OVER w AS sq_ft_before, sq_ft AS sq_ft_after,
       lag(est_material) OVER w AS est_material_before, est_material AS est_material_after,
       lag(tcd) OVER w AS tcd_before, tcd AS tcd_after
FROM versions
WINDOW w AS (PARTITION BY work_order_id ORDER BY updated_at NULLS FIRST, spec_id)
QUALIFY version > 1
