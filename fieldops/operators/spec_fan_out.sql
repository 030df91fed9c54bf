-- Work orders with two or more specification rows.
WITH c AS (
  SELECT work_order_id, count(*)::BIGINT AS spec_rows,
         count(*) FILTER (WHERE deleted_at IS NULL)::BIGINT AS live_spec_rows,
         max(updated_at) FILTER (WHERE deleted_at IS NULL) AS newest_updated_at
  FROM work_order_services_json GROUP BY work_order_id)
SELECT c.work_order_id, c.spec_rows, c.live_spec_rows, c.newest_updated_at,
       coalesce((SELECT count(*) FROM work_order_services_json s
                 WHERE s.work_order_id = c.work_order_id AND s.deleted_at IS NULL
                   AND s.updated_at = c.newest_updated_at) >= 2, false) AS tied_newest
FROM c
WHERE c.spec_rows >= 2 AND c.work_order_id IN (SELECT id FROM work_orders)
