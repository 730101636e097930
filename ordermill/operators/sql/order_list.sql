-- Orders of registered customers with the customer's name.
SELECT o.id, c.name AS customer, o.status, o.priority, o.due_date, o.created_at, o.updated_at
FROM shop_orders o JOIN customers c ON c.id = o.customer_id
ORDER BY o.id
