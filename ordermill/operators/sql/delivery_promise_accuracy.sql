-- Finished orders with a due date per customer, on time when first DONE's day <= due date.
WITH d AS (SELECT order_id, min(changed_at) AS done_at FROM order_status_history
           WHERE status = 'DONE' GROUP BY order_id),
o AS (
  SELECT o.customer_id, CAST(d.done_at AS DATE) - o.due_date AS late
  FROM shop_orders o JOIN d ON d.order_id = o.id
  WHERE o.customer_id IS NOT NULL AND o.due_date IS NOT NULL
)
SELECT c.id AS customer_id, c.name, CAST(count(*) AS BIGINT) AS finished_orders,
       CAST(count(*) FILTER (WHERE late <= 0) AS BIGINT) AS on_time_orders,
       CAST(coalesce(sum(late) FILTER (WHERE late > 0), 0) AS BIGINT) AS days_late,
       CAST(count(*) FILTER (WHERE late <= 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS on_time_share
FROM customers c JOIN o ON o.customer_id = c.id
GROUP BY c.id, c.name
