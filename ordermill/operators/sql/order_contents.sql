-- Lines of existing orders with product and (optional) material names.
SELECT oi.order_id, p.name AS product, m.name AS material, oi.quantity, oi.notes
FROM order_items oi
JOIN shop_orders o ON o.id = oi.order_id
JOIN catalog p ON p.id = oi.product_id
LEFT JOIN catalog m ON m.id = oi.material_id
ORDER BY oi.order_id, oi.id
