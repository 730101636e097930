-- Transitions between consecutive distinct history rows of each order.
WITH d AS (SELECT DISTINCT order_id, status, changed_at, changed_by, comment FROM order_status_history),
p AS (
  SELECT order_id, status AS to_status,
         lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, status,
                           changed_by NULLS FIRST, comment NULLS FIRST) AS from_status
  FROM d
)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM p GROUP BY from_status, to_status
