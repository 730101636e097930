-- All orders and those in each dashboard status.
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE status = 'NEW') AS BIGINT) AS new_orders,
       CAST(count(*) FILTER (WHERE status = 'IN_PROGRESS') AS BIGINT) AS in_progress_orders,
       CAST(count(*) FILTER (WHERE status = 'DONE') AS BIGINT) AS done_orders,
       CAST(count(*) FILTER (WHERE status = 'CANCELED') AS BIGINT) AS canceled_orders
FROM shop_orders
