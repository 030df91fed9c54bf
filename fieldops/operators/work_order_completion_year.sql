-- Year each live work order finished, or ''.
WITH d AS (
  SELECT work_order_id,
         max(CASE WHEN date < TIMESTAMP '2025-01-01 00:00:00' THEN date END) AS last_date,
         min(CASE WHEN date > TIMESTAMP '2025-01-01 00:00:00' THEN date END) AS next_date
  FROM tasks GROUP BY work_order_id)
SELECT w.id AS work_order_id,
       CASE WHEN d.next_date IS NULL AND w.work_order_status_id IN (3, 4, 7) AND d.last_date IS NOT NULL
            THEN CAST(year(d.last_date) AS VARCHAR) ELSE '' END AS completion_year
FROM work_orders w LEFT JOIN d ON d.work_order_id = w.id
WHERE w.deleted_at IS NULL
