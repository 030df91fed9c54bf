-- Crack and concrete-joint feet per work order and spec service over live specs of in-scope work.
WITH docs AS (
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
  FROM t)
SELECT work_order_id, service_id,
       sum(CASE WHEN lower(rtrim(area_type)) = 'crack' THEN coalesce(len_n, 0) ELSE 0 END) AS crack_ft,
       sum(CASE WHEN lower(rtrim(area_type)) = 'ccj' THEN coalesce(len_n, 0) ELSE 0 END) AS ccj_ft,
       CASE WHEN service_id = 7 THEN sum(CASE WHEN lower(rtrim(area_type)) = 'ccj' THEN coalesce(len_n, 0) ELSE 0 END) END AS ccj_reported
FROM n
WHERE service_id IN (SELECT id FROM services)
  AND work_order_id IN (SELECT w.id FROM work_orders w JOIN jobs j ON j.id = w.job_id
                        WHERE w.deleted_at IS NULL AND j.deleted_at IS NULL
                          AND j.project_stage_id IS NOT NULL AND j.project_stage_id <> 10)
GROUP BY work_order_id, service_id
