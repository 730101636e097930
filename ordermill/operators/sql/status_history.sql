-- History rows of existing orders with the author's full name.
SELECT h.order_id, h.status, h.changed_at, u.full_name AS changed_by, h.comment
FROM order_status_history h
JOIN shop_orders o ON o.id = h.order_id
LEFT JOIN users u ON u.id = h.changed_by
ORDER BY h.order_id, h.changed_at
