-- Bid and revenue text parsed to numbers: blank is 0, plain decimals their value, anything else null.
WITH p AS (
  SELECT id, work_order_id, trim(bid) AS b, trim(revenue) AS r FROM work_order_subcontractors),
v AS (
  SELECT id, work_order_id,
    CASE WHEN b = '' THEN 0.0
         WHEN regexp_full_match(b, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(b AS DOUBLE)
    END AS bv,
    CASE WHEN r = '' THEN 0.0
         WHEN regexp_full_match(r, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r AS DOUBLE)
    END AS rv
  FROM p)
SELECT id, work_order_id,
       CASE WHEN isinf(bv) THEN NULL ELSE bv END AS bid_value,
       CASE WHEN isinf(rv) THEN NULL ELSE rv END AS revenue_value
FROM v
