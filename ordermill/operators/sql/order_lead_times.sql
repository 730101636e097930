-- Hours from creation to the first recorded DONE.
WITH d AS (SELECT order_id, min(changed_at) AS done_at FROM order_status_history
           WHERE status = 'DONE' GROUP BY order_id)
SELECT o.id AS order_id, o.created_at, d.done_at,
       CAST(epoch_us(d.done_at) - epoch_us(o.created_at) AS DOUBLE) / 3600000000.0 AS lead_hours
FROM shop_orders o JOIN d ON d.order_id = o.id
