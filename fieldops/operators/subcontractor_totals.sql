-- Cost and revenue per work order over live subcontractor rows, unparseable amounts as 0.
WITH p AS (
  SELECT work_order_id, trim(bid) AS b, trim(revenue) AS r
  FROM work_order_subcontractors WHERE deleted_at IS NULL),
v AS (
  SELECT work_order_id,
    CASE WHEN b = '' THEN 0.0
         WHEN regexp_full_match(b, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(b AS DOUBLE)
    END AS bv,
    CASE WHEN r = '' THEN 0.0
         WHEN regexp_full_match(r, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r AS DOUBLE)
    END AS rv
  FROM p)
SELECT work_order_id,
       sum(CASE WHEN bv IS NULL OR isinf(bv) THEN 0.0 ELSE bv END) AS sub_cost,
       sum(CASE WHEN rv IS NULL OR isinf(rv) THEN 0.0 ELSE rv END) AS sub_revenue
FROM v GROUP BY work_order_id
