-- One row per dashboard status, zeros included.
SELECT s.status, CAST(count(o.id) AS BIGINT) AS orders_count
FROM (VALUES (0, 'NEW'), (1, 'IN_PROGRESS'), (2, 'DONE'), (3, 'CANCELED')) s(ord, status)
LEFT JOIN shop_orders o ON o.status = s.status
GROUP BY s.ord, s.status ORDER BY s.ord
