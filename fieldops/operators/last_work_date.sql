-- Latest task date before the report time (2025-01-01), per known work order.
SELECT t.work_order_id, max(t.date) AS last_date, strftime(max(t.date), '%m-%d-%Y') AS last_date_text
FROM tasks t
WHERE t.date < TIMESTAMP '2025-01-01 00:00:00'
  AND t.work_order_id IN (SELECT id FROM work_orders)
GROUP BY t.work_order_id
