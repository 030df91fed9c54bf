-- 'season - year' completion label of every specification row, TBD for a missing part.
SELECT id AS spec_id, work_order_id,
  coalesce(CASE WHEN json_valid(fields) THEN
             CASE WHEN json_type(fields, '$.serviceConditions.completion_season') NOT IN ('OBJECT', 'ARRAY')
                  THEN json_extract_string(fields, '$.serviceConditions.completion_season') END END, 'TBD')
  || ' - ' ||
  coalesce(CASE WHEN json_valid(fields) THEN
             CASE WHEN json_type(fields, '$.serviceConditions.completion_year') NOT IN ('OBJECT', 'ARRAY')
                  THEN json_extract_string(fields, '$.serviceConditions.completion_year') END END, 'TBD') AS tcd
FROM work_order_services_json
