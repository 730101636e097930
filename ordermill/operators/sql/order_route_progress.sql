-- Step counts and share done per existing order.
SELECT o.id AS order_id, o.status, CAST(count(*) AS BIGINT) AS total_steps,
       CAST(count(*) FILTER (WHERE rs.status = 'DONE') AS BIGINT) AS done_steps,
       CAST(count(*) FILTER (WHERE rs.status = 'IN_PROGRESS') AS BIGINT) AS in_progress_steps,
       CAST(count(*) FILTER (WHERE rs.status = 'PLANNED') AS BIGINT) AS planned_steps,
       CAST(count(*) FILTER (WHERE rs.status = 'DONE') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS done_share
FROM route_steps rs
JOIN order_items oi ON oi.id = rs.order_item_id
JOIN shop_orders o ON o.id = oi.order_id
GROUP BY o.id, o.status
