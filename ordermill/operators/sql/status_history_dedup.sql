-- Distinct history rows with their number of copies.
SELECT order_id, status, changed_at, changed_by, comment, CAST(count(*) AS BIGINT) AS copies
FROM order_status_history GROUP BY ALL
