-- Stays in each status until the order's next distinct history row.
WITH d AS (SELECT DISTINCT order_id, status, changed_at, changed_by, comment FROM order_status_history),
s AS (
  SELECT order_id, status, changed_at,
         lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, status) AS next_at
  FROM d
)
SELECT status, CAST(count(*) AS BIGINT) AS stays, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(epoch_us(next_at) - epoch_us(changed_at)) AS DOUBLE) / 3600000000.0 AS total_hours,
       CAST(sum(epoch_us(next_at) - epoch_us(changed_at)) AS DOUBLE) / CAST(count(*) AS DOUBLE) / 3600000000.0 AS avg_hours,
       CAST(max(epoch_us(next_at) - epoch_us(changed_at)) AS DOUBLE) / 3600000000.0 AS max_hours
FROM s WHERE next_at IS NOT NULL GROUP BY status
