-- Earliest task date after the report time (2025-01-01), per known work order.
SELECT t.work_order_id, min(t.date) AS next_date, strftime(min(t.date), '%m-%d-%Y') AS next_date_text
FROM tasks t
WHERE t.date > TIMESTAMP '2025-01-01 00:00:00'
  AND t.work_order_id IN (SELECT id FROM work_orders)
GROUP BY t.work_order_id
