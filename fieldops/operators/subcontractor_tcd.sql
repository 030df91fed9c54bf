-- 'quarter - year' of each work order's newest live subcontractor row.
SELECT work_order_id, coalesce(tcd_qtr, 'TBD') || ' - ' || coalesce(tcd_year, 'TBD') AS tcd
FROM (SELECT *, row_number() OVER (PARTITION BY work_order_id
                                   ORDER BY tcd_year DESC NULLS LAST, tcd_qtr DESC NULLS LAST, id DESC) AS rn
      FROM work_order_subcontractors WHERE deleted_at IS NULL)
WHERE rn = 1
