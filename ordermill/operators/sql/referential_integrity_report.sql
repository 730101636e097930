-- Child rows with a value and orphans (value without parent) per reference.
WITH refs AS (
  SELECT 'order_items.order_id' AS reference, c.order_id AS v, (SELECT count(*) FROM shop_orders p WHERE p.id = c.order_id) AS hit FROM order_items c
  UNION ALL SELECT 'order_items.product_id', c.product_id, (SELECT count(*) FROM catalog p WHERE p.id = c.product_id) FROM order_items c
  UNION ALL SELECT 'order_items.material_id', c.material_id, (SELECT count(*) FROM catalog p WHERE p.id = c.material_id) FROM order_items c
  UNION ALL SELECT 'route_steps.order_item_id', c.order_item_id, (SELECT count(*) FROM order_items p WHERE p.id = c.order_item_id) FROM route_steps c
  UNION ALL SELECT 'route_steps.operation_id', c.operation_id, (SELECT count(*) FROM operations p WHERE p.id = c.operation_id) FROM route_steps c
  UNION ALL SELECT 'route_steps.workshop_id', c.workshop_id, (SELECT count(*) FROM workshops p WHERE p.id = c.workshop_id) FROM route_steps c
  UNION ALL SELECT 'operation_logs.route_step_id', c.route_step_id, (SELECT count(*) FROM route_steps p WHERE p.id = c.route_step_id) FROM operation_logs c
  UNION ALL SELECT 'operation_logs.equipment_id', c.equipment_id, (SELECT count(*) FROM equipment p WHERE p.id = c.equipment_id) FROM operation_logs c
  UNION ALL SELECT 'operation_logs.operator_id', c.operator_id, (SELECT count(*) FROM users p WHERE p.id = c.operator_id) FROM operation_logs c
  UNION ALL SELECT 'equipment.workshop_id', c.workshop_id, (SELECT count(*) FROM workshops p WHERE p.id = c.workshop_id) FROM equipment c
  UNION ALL SELECT 'shop_orders.customer_id', c.customer_id, (SELECT count(*) FROM customers p WHERE p.id = c.customer_id) FROM shop_orders c
  UNION ALL SELECT 'order_status_history.order_id', c.order_id, (SELECT count(*) FROM shop_orders p WHERE p.id = c.order_id) FROM order_status_history c
  UNION ALL SELECT 'order_status_history.changed_by', c.changed_by, (SELECT count(*) FROM users p WHERE p.id = c.changed_by) FROM order_status_history c
)
SELECT reference, CAST(count(v) AS BIGINT) AS child_rows,
       CAST(count(v) FILTER (WHERE hit = 0) AS BIGINT) AS orphan_rows
FROM refs GROUP BY reference
