-- One labelled header row per eligible job.
SELECT j.id AS job_id,
       CASE j.region_id WHEN 1 THEN 'HAU' WHEN 2 THEN 'HAA' WHEN 4 THEN 'HAU - SE'
                        WHEN 5 THEN 'HAU - TX' WHEN 3 THEN 'Unknown' ELSE 'Null' END AS region,
       j.sub_region_id, j.location_id, j.name AS job_name, ps.display_name AS stage_name,
       coalesce(e.first_name, '') || ' ' || coalesce(e.last_name, '') AS estimator_name,
       coalesce(m.first_name, '') || ' ' || coalesce(m.last_name, '') AS manager_name
FROM jobs j
LEFT JOIN project_stages ps ON ps.id = j.project_stage_id
LEFT JOIN users e ON e.id = j.estimator_id
LEFT JOIN users m ON m.id = j.manager_id
WHERE j.deleted_at IS NULL AND j.project_status_id IS NOT NULL AND j.project_status_id <> 10
  AND j.name IS NOT NULL
  AND lower(j.name) NOT LIKE '%warranty%' AND lower(j.name) NOT LIKE '%test%'
